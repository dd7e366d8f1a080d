-- Chart and comment files that landed on a UTC day after their run date.
WITH f AS (
  SELECT file_path, max(landed_at) AS landed_at FROM (
    SELECT file_path, landed_at FROM video_charts UNION ALL SELECT file_path, landed_at FROM comment_threads
  ) GROUP BY file_path
)
SELECT file_path,
  CASE WHEN split_part(file_path, '/', -1) = 'videos.json' THEN 'videos' ELSE 'comments' END AS kind,
  CAST(split_part(file_path, '/', 2) AS DATE) AS run_date, split_part(file_path, '/', 3) AS region_code, landed_at,
  CAST(date_diff('day', CAST(split_part(file_path, '/', 2) AS DATE), CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
FROM f
WHERE CAST(timezone('UTC', landed_at) AS DATE) > CAST(split_part(file_path, '/', 2) AS DATE)
