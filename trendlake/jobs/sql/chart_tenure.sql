-- First and last run, runs, regions other than GL and global presence of each video.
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
)
SELECT video_id, min(run_date) AS first_run, max(run_date) AS last_run,
  count(DISTINCT run_date) AS runs,
  count(DISTINCT CASE WHEN region_code <> 'GL' THEN region_code END) AS regions,
  bool_or(region_code = 'GL') AS in_global
FROM series GROUP BY video_id
