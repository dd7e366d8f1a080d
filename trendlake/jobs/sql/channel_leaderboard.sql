-- Per channel: distinct videos, snapshots, regions, best views and the latest name.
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
), rows AS (SELECT * FROM fv WHERE video_id IS NOT NULL AND channel_id IS NOT NULL),
names AS (
  SELECT channel_id, channel_name FROM (
    SELECT channel_id, channel_name, row_number() OVER (PARTITION BY channel_id
      ORDER BY ingestion_date_utc DESC, channel_name ASC NULLS LAST) AS rn FROM rows) WHERE rn = 1
)
SELECT r.channel_id, n.channel_name, count(DISTINCT video_id) AS videos,
  count(DISTINCT (video_id, region_code, ingestion_date_utc)) AS snapshots,
  count(DISTINCT region_code) AS regions, max(view_count) AS max_views
FROM rows r JOIN names n ON r.channel_id = n.channel_id
GROUP BY r.channel_id, n.channel_name
