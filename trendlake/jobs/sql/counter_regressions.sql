-- Snapshots whose view count fell below the previous snapshot in the same region.
WITH series AS (
  SELECT video_id, region_code, run_date, view_count, like_count, comment_count FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, region_code, run_date
      ORDER BY view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST) AS rn
    FROM (
      SELECT id AS video_id, split_part(file_path, '/', 3) AS region_code,
        CAST(split_part(file_path, '/', 2) AS DATE) AS run_date,
        CASE WHEN regexp_full_match(statistics.viewCount, '[+-]?[0-9]+') THEN TRY_CAST(statistics.viewCount AS BIGINT) END AS view_count,
        CASE WHEN regexp_full_match(statistics.likeCount, '[+-]?[0-9]+') THEN TRY_CAST(statistics.likeCount AS BIGINT) END AS like_count,
        CASE WHEN regexp_full_match(statistics.commentCount, '[+-]?[0-9]+') THEN TRY_CAST(statistics.commentCount AS BIGINT) END AS comment_count
      FROM video_charts WHERE id IS NOT NULL
    )
  ) WHERE rn = 1
), lagged AS (
  SELECT *, lag(run_date) OVER w AS prev_run_date, lag(view_count) OVER w AS prev_view_count
  FROM series WINDOW w AS (PARTITION BY video_id, region_code ORDER BY run_date)
)
SELECT video_id, region_code, run_date, prev_run_date, view_count, prev_view_count
FROM lagged WHERE view_count IS NOT NULL AND prev_view_count IS NOT NULL AND view_count < prev_view_count
