-- Chart files holding repeated rows or one video at two or more positions.
WITH f AS (
  SELECT file_path, count(*) - count(DISTINCT position) AS repeated_rows FROM video_charts GROUP BY file_path
), v AS (
  SELECT file_path, count(*) AS repeated_videos FROM (
    SELECT file_path, id FROM video_charts WHERE id IS NOT NULL GROUP BY file_path, id HAVING count(DISTINCT position) >= 2
  ) GROUP BY file_path
)
SELECT f.file_path, CAST(split_part(f.file_path, '/', 2) AS DATE) AS run_date, split_part(f.file_path, '/', 3) AS region_code,
  f.repeated_rows, coalesce(v.repeated_videos, 0) AS repeated_videos
FROM f LEFT JOIN v ON f.file_path = v.file_path
WHERE f.repeated_rows > 0 OR coalesce(v.repeated_videos, 0) > 0
