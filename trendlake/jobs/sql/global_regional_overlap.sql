-- Per run with a global chart: global videos, those also charting regionally, regional videos.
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
), pv AS (
  SELECT run_date, video_id, bool_or(region_code = 'GL') AS g, bool_or(region_code <> 'GL') AS r
  FROM series GROUP BY run_date, video_id
)
SELECT run_date, CAST(sum(CASE WHEN g THEN 1 ELSE 0 END) AS BIGINT) AS global_videos,
  CAST(sum(CASE WHEN g AND r THEN 1 ELSE 0 END) AS BIGINT) AS shared_videos,
  CAST(sum(CASE WHEN r THEN 1 ELSE 0 END) AS BIGINT) AS regional_videos
FROM pv GROUP BY run_date HAVING sum(CASE WHEN g THEN 1 ELSE 0 END) > 0
