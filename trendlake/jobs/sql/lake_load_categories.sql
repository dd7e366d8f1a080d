-- The lake categories: every category row landed by the end of the first run date.
SELECT
  CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS category_id,
  snippet.title AS category_title,
  split_part(split_part(file_path, '/', -1), '.', 1) AS region_code
FROM category_lists
WHERE CAST(timezone('UTC', landed_at) AS DATE) <= CAST((SELECT min(split_part(file_path, '/', 2)) FROM video_charts) AS DATE)
