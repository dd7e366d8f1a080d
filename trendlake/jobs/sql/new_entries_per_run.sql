-- Per run and region: first entries, returns after a gap, and stays.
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
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prior_run
  FROM (SELECT DISTINCT CAST(split_part(file_path, '/', 2) AS DATE) AS run_date FROM video_charts)
), s AS (
  SELECT series.*, lag(series.run_date) OVER (PARTITION BY video_id, region_code ORDER BY series.run_date) AS prev
  FROM series
)
SELECT s.run_date, region_code,
  CAST(sum(CASE WHEN prev IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS entries,
  CAST(sum(CASE WHEN prev IS NOT NULL AND prev IS DISTINCT FROM prior_run THEN 1 ELSE 0 END) AS BIGINT) AS returns,
  CAST(sum(CASE WHEN prev IS NOT NULL AND prev = prior_run THEN 1 ELSE 0 END) AS BIGINT) AS stays
FROM s LEFT JOIN runs ON s.run_date = runs.run_date
GROUP BY s.run_date, region_code
