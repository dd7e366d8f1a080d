-- Per kind and region: files and distinct items of run 2025-09-10.
SELECT 'videos' AS kind, split_part(file_path, '/', 3) AS region_code, count(DISTINCT file_path) AS files,
  count(DISTINCT (file_path, position)) AS items
FROM video_charts WHERE split_part(file_path, '/', 2) = '2025-09-10' AND split_part(file_path, '/', -1) = 'videos.json'
GROUP BY 2
UNION ALL
SELECT 'comments', split_part(file_path, '/', 3), count(DISTINCT file_path), count(DISTINCT (file_path, position))
FROM comment_threads WHERE split_part(file_path, '/', 2) = '2025-09-10'
  AND regexp_full_match(split_part(file_path, '/', -1), 'comments_[0-9]+\.json')
GROUP BY 2
