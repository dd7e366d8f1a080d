-- One row per landed file with kind, run date, region, comment ordinal, landing time and items.
WITH items AS (
  SELECT file_path, position, landed_at FROM video_charts
  UNION ALL SELECT file_path, position, landed_at FROM comment_threads
  UNION ALL SELECT file_path, position, landed_at FROM category_lists
), f AS (
  SELECT file_path, max(landed_at) AS landed_at, count(DISTINCT position) AS items FROM items GROUP BY file_path
)
SELECT file_path,
  CASE WHEN file_path LIKE 'util/categories/%' THEN 'categories'
       WHEN split_part(file_path, '/', -1) = 'videos.json' THEN 'videos'
       WHEN regexp_full_match(split_part(file_path, '/', -1), 'comments_[0-9]+\.json') THEN 'comments' END AS kind,
  CASE WHEN file_path LIKE 'util/categories/%' THEN NULL ELSE TRY_CAST(split_part(file_path, '/', 2) AS DATE) END AS run_date,
  CASE WHEN file_path LIKE 'util/categories/%' THEN split_part(split_part(file_path, '/', -1), '.', 1)
       ELSE split_part(file_path, '/', 3) END AS region_code,
  TRY_CAST(regexp_extract(split_part(file_path, '/', -1), '^comments_([0-9]+)\.json$', 1) AS INTEGER) AS ordinal,
  landed_at, items
FROM f
