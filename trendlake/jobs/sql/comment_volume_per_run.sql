-- Per run: comment rows, files, distinct comments and videos, and the hottest video's row share.
WITH rows AS (
  SELECT CAST(split_part(file_path, '/', 2) AS DATE) AS run_date, file_path,
    snippet.topLevelComment.id AS comment_id, snippet.videoId AS video_id
  FROM comment_threads
), hot AS (
  SELECT run_date, max(n) AS hot_rows FROM (
    SELECT run_date, video_id, count(*) AS n FROM rows WHERE video_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1
)
SELECT r.run_date, count(*) AS rows, count(DISTINCT file_path) AS files, count(DISTINCT comment_id) AS comments,
  count(DISTINCT video_id) AS videos, CAST(coalesce(any_value(h.hot_rows), 0) AS DOUBLE) / count(*) AS hot_share
FROM rows r LEFT JOIN hot h ON r.run_date = h.run_date GROUP BY r.run_date
