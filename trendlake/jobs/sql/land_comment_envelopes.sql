-- One row per comment file with its number of distinct positions.
SELECT file_path, count(DISTINCT position) AS items FROM comment_threads GROUP BY file_path
