-- The seeded category dimension: first-run categories numbered by region, id and title.
WITH cats AS (
SELECT
  CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS category_id,
  snippet.title AS category_title,
  split_part(split_part(file_path, '/', -1), '.', 1) AS region_code
FROM category_lists
WHERE CAST(timezone('UTC', landed_at) AS DATE) <= CAST((SELECT min(split_part(file_path, '/', 2)) FROM video_charts) AS DATE)
), seeded AS (
  SELECT CAST(row_number() OVER (ORDER BY region_code ASC, category_id ASC NULLS LAST, category_title ASC NULLS LAST) AS INTEGER) AS category_key,
    category_id, category_title, region_code
  FROM cats
)
SELECT * FROM seeded
