-- Per run and region: distinct charted videos in each category id (text as given).
WITH fv AS (
  SELECT id AS video_id, snippet.categoryId AS category_id, snippet.channelId AS channel_id,
    snippet.channelTitle AS channel_name, snippet.title AS video_title,
    CAST(timezone('UTC', snippet.publishedAt) AS DATE) AS published_date_utc,
    CASE WHEN regexp_full_match(statistics.viewCount, '[+-]?[0-9]+') THEN TRY_CAST(statistics.viewCount AS BIGINT) END AS view_count,
    CASE WHEN regexp_full_match(statistics.likeCount, '[+-]?[0-9]+') THEN TRY_CAST(statistics.likeCount AS BIGINT) END AS like_count,
    CASE WHEN regexp_full_match(statistics.commentCount, '[+-]?[0-9]+') THEN TRY_CAST(statistics.commentCount AS BIGINT) END AS comment_count,
    split_part(file_path, '/', 3) AS region_code,
    split_part(file_path, '/', 2) AS ingestion_date_utc
  FROM video_charts
)
SELECT CAST(ingestion_date_utc AS DATE) AS run_date, region_code, category_id, count(DISTINCT video_id) AS videos
FROM fv WHERE video_id IS NOT NULL GROUP BY 1, 2, 3
