-- Per comment: change of its best like count since the previous run that holds it.
WITH best AS (
  SELECT snippet.topLevelComment.id AS comment_id, CAST(split_part(file_path, '/', 2) AS DATE) AS run_date,
    max(snippet.topLevelComment.snippet.likeCount) AS like_count
  FROM comment_threads WHERE snippet.topLevelComment.id IS NOT NULL GROUP BY ALL
), lagged AS (
  SELECT *, lag(run_date) OVER w AS prev_run_date, lag(like_count) OVER w AS prev_count
  FROM best WINDOW w AS (PARTITION BY comment_id ORDER BY run_date)
)
SELECT comment_id, run_date, prev_run_date, like_count, CAST(like_count AS BIGINT) - prev_count AS like_delta
FROM lagged WHERE prev_run_date IS NOT NULL
