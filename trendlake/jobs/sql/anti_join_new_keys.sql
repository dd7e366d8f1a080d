-- Comment rows of run 2025-10-08's batch whose id no earlier run brought.
WITH batch AS (
WITH c AS (
  SELECT
    snippet.topLevelComment.id AS comment_id,
    regexp_replace(snippet.topLevelComment.snippet.authorDisplayName, '^@', '') AS author_display_name,
    snippet.topLevelComment.snippet.channelId AS content_channel_id,
    snippet.topLevelComment.snippet.textOriginal AS author_comment_original,
    CAST(timezone('UTC', snippet.topLevelComment.snippet.publishedAt) AS DATE) AS published_date_utc,
    strftime(timezone('UTC', snippet.topLevelComment.snippet.publishedAt), '%H:%M:%S') AS published_time_utc,
    snippet.topLevelComment.snippet.likeCount AS like_count,
    snippet.totalReplyCount AS total_replies_count,
    snippet.videoId AS video_id,
    '02:30:00' AS ingestion_time_utc,
    split_part(file_path, '/', 2) AS ingestion_date_utc
  FROM comment_threads
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ingestion_date_utc, comment_id
    ORDER BY like_count DESC NULLS LAST, comment_id ASC NULLS LAST, author_display_name ASC NULLS LAST,
      content_channel_id ASC NULLS LAST, author_comment_original ASC NULLS LAST, published_date_utc ASC NULLS LAST,
      published_time_utc ASC NULLS LAST, total_replies_count ASC NULLS LAST, video_id ASC NULLS LAST,
      ingestion_time_utc ASC NULLS LAST, ingestion_date_utc ASC NULLS LAST) AS rn
  FROM c
)
SELECT comment_id, author_display_name, content_channel_id, author_comment_original, published_date_utc,
  published_time_utc, like_count, total_replies_count, video_id, ingestion_time_utc, ingestion_date_utc
FROM ranked WHERE rn = 1
)
SELECT comment_id, video_id, like_count, ingestion_date_utc FROM batch b
WHERE ingestion_date_utc = '2025-10-08'
  AND NOT EXISTS (SELECT 1 FROM comment_threads c WHERE split_part(c.file_path, '/', 2) < '2025-10-08'
                  AND c.snippet.topLevelComment.id = b.comment_id)
