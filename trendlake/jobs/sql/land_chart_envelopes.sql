-- One row per chart file with its number of distinct positions.
SELECT file_path, count(DISTINCT position) AS items FROM video_charts GROUP BY file_path
