-- Chart snapshots whose category id is not in their region's category files.
WITH snaps AS (
  SELECT DISTINCT id AS video_id, split_part(file_path, '/', 3) AS region_code,
    CAST(split_part(file_path, '/', 2) AS DATE) AS run_date, snippet.categoryId AS category_id
  FROM video_charts WHERE id IS NOT NULL
), known AS (
  SELECT DISTINCT split_part(split_part(file_path, '/', -1), '.', 1) AS region_code, TRY_CAST(id AS INTEGER) AS cat
  FROM category_lists WHERE regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL
)
SELECT s.* FROM snaps s
WHERE NOT EXISTS (
  SELECT 1 FROM known k WHERE k.region_code = s.region_code
    AND regexp_full_match(s.category_id, '[+-]?[0-9]+') AND k.cat = TRY_CAST(s.category_id AS INTEGER))
