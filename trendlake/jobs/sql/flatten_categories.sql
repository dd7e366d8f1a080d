-- Typed category rows; the region is the file name up to its first dot.
SELECT
  CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS category_id,
  snippet.title AS category_title,
  split_part(split_part(file_path, '/', -1), '.', 1) AS region_code
FROM category_lists
