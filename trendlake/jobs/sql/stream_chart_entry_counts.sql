-- Per run and region: distinct chart positions and distinct non-null video ids.
SELECT CAST(split_part(file_path, '/', 2) AS DATE) AS run_date, split_part(file_path, '/', 3) AS region_code,
  count(DISTINCT position) AS entries, count(DISTINCT id) AS videos
FROM video_charts GROUP BY 1, 2
