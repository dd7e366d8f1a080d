-- One keyed row per video id of run 2025-07-30, preferring a known category key.
WITH cats AS (
SELECT
  CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS category_id,
  snippet.title AS category_title,
  split_part(split_part(file_path, '/', -1), '.', 1) AS region_code
FROM category_lists
WHERE CAST(timezone('UTC', landed_at) AS DATE) <= CAST((SELECT min(split_part(file_path, '/', 2)) FROM video_charts) AS DATE)
), seeded AS (
  SELECT CAST(row_number() OVER (ORDER BY region_code ASC, category_id ASC NULLS LAST, category_title ASC NULLS LAST) AS INTEGER) AS category_key,
    category_id, category_title, region_code
  FROM cats
), fv AS (
WITH v AS (
  SELECT *,
    coalesce(contentDetails.duration, '') AS dur,
    timezone('UTC', snippet.publishedAt) AS pub
  FROM video_charts
), parts AS (
  SELECT *,
    TRY_CAST(coalesce(nullif(regexp_extract(dur, '([0-9]+)D', 1, 'i'), ''), '0') AS BIGINT) AS d,
    regexp_extract(dur, 'T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', ['hours', 'minutes', 'seconds'], 'i') AS clock,
    TRY_CAST(coalesce(nullif(clock['hours'], ''), '0') AS BIGINT) AS h,
    TRY_CAST(coalesce(nullif(clock['minutes'], ''), '0') AS BIGINT) AS m,
    TRY_CAST(coalesce(nullif(clock['seconds'], ''), '0') AS BIGINT) AS s
  FROM v
)
SELECT
  id AS video_id,
  snippet.categoryId AS category_id,
  CAST(pub AS DATE) AS published_date_utc,
  strftime(pub, '%H:%M:%S') AS published_time_utc,
  snippet.channelId AS channel_id,
  snippet.title AS video_title,
  snippet.channelTitle AS channel_name,
  snippet.defaultLanguage AS default_language,
  snippet.liveBroadcastContent AS live_broadcast_content,
  snippet.defaultAudioLanguage AS default_audio_language,
  contentDetails.definition AS content_definition,
  status.madeForKids AS content_made_for_kids,
  CASE WHEN regexp_full_match(statistics.viewCount, '[+-]?[0-9]+') THEN TRY_CAST(statistics.viewCount AS BIGINT) END AS view_count,
  CASE WHEN regexp_full_match(statistics.likeCount, '[+-]?[0-9]+') THEN TRY_CAST(statistics.likeCount AS BIGINT) END AS like_count,
  CASE WHEN regexp_full_match(statistics.commentCount, '[+-]?[0-9]+') THEN TRY_CAST(statistics.commentCount AS BIGINT) END AS comment_count,
  paidProductPlacementDetails.hasPaidProductPlacement AS paid_product_placement,
  map_keys(contentDetails.contentRating)[1] AS rating_type,
  map_values(contentDetails.contentRating)[1] AS rating_value,
  split_part(file_path, '/', 3) AS region_code,
  TRY_CAST(d * 86400 + h * 3600 + m * 60 + s AS INTEGER) AS content_duration_seconds,
  split_part(file_path, '/', 2) AS ingestion_date_utc,
  '02:30:00' AS ingestion_time_utc
FROM parts
), keyed AS (
  SELECT fv.*, s.category_key FROM fv LEFT JOIN seeded s
    ON s.region_code = fv.region_code AND regexp_full_match(fv.category_id, '[+-]?[0-9]+')
   AND s.category_id = TRY_CAST(fv.category_id AS INTEGER)
), chosen AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY category_key IS NULL, region_code ASC NULLS LAST, category_key ASC NULLS LAST, category_id ASC NULLS LAST, published_date_utc ASC NULLS LAST, published_time_utc ASC NULLS LAST, channel_id ASC NULLS LAST, video_title ASC NULLS LAST, channel_name ASC NULLS LAST, default_language ASC NULLS LAST, live_broadcast_content ASC NULLS LAST, default_audio_language ASC NULLS LAST, content_definition ASC NULLS LAST, content_made_for_kids ASC NULLS LAST, view_count ASC NULLS LAST, like_count ASC NULLS LAST, comment_count ASC NULLS LAST, paid_product_placement ASC NULLS LAST, rating_type ASC NULLS LAST, rating_value ASC NULLS LAST, content_duration_seconds ASC NULLS LAST, ingestion_date_utc ASC NULLS LAST, ingestion_time_utc ASC NULLS LAST) AS rn
  FROM keyed WHERE ingestion_date_utc = '2025-07-30'
)
SELECT video_id, region_code, category_key FROM chosen WHERE rn = 1
