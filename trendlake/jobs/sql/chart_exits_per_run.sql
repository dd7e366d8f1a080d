-- Per run and region: videos charted there at the previous run date but not at this one.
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
), runs AS (
  SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS following_run
  FROM (SELECT DISTINCT CAST(split_part(file_path, '/', 2) AS DATE) AS run_date FROM video_charts)
), s AS (
  SELECT series.*, lead(series.run_date) OVER (PARTITION BY video_id, region_code ORDER BY series.run_date) AS next_run
  FROM series
)
SELECT r.following_run AS run_date, s.region_code, count(*) AS exits
FROM s JOIN runs r ON s.run_date = r.run_date
WHERE r.following_run IS NOT NULL AND (s.next_run IS NULL OR s.next_run <> r.following_run)
GROUP BY 1, 2
