-- Distinct comment rows that cannot be keyed or attributed, with the first rule broken.
WITH d AS (
  SELECT *, CAST(split_part(file_path, '/', 2) AS DATE) AS run_date,
    CAST(split_part(file_path, '/', 2) AS DATE) + INTERVAL 1 DAY AS next_day
  FROM (SELECT DISTINCT ON (file_path, position) * FROM comment_threads)
), r AS (
  SELECT file_path, position, run_date, snippet.topLevelComment.id AS comment_id, snippet.videoId AS video_id,
    CASE WHEN snippet.topLevelComment.id IS NULL THEN 'null_comment_id'
         WHEN snippet.videoId IS NULL THEN 'null_video_id'
         WHEN snippet.topLevelComment.snippet.likeCount IS NULL THEN 'null_like_count'
         WHEN timezone('UTC', snippet.topLevelComment.snippet.publishedAt) >= next_day THEN 'late_published' END AS reason
  FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
