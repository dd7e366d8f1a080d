-- Per video: distinct best-row comments, their summed likes and the most liked comment.
WITH best AS (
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
    PARTITION BY comment_id
    ORDER BY like_count DESC NULLS LAST, ingestion_date_utc DESC NULLS LAST, author_display_name ASC NULLS LAST,
      content_channel_id ASC NULLS LAST, author_comment_original ASC NULLS LAST, published_date_utc ASC NULLS LAST,
      published_time_utc ASC NULLS LAST, total_replies_count ASC NULLS LAST, video_id ASC NULLS LAST,
      ingestion_time_utc ASC NULLS LAST) AS rn
  FROM c
)
SELECT comment_id, author_display_name, content_channel_id, author_comment_original, published_date_utc,
  published_time_utc, like_count, total_replies_count, video_id, ingestion_time_utc, ingestion_date_utc
FROM ranked WHERE rn = 1
), rows AS (SELECT * FROM best WHERE comment_id IS NOT NULL AND video_id IS NOT NULL),
top AS (
  SELECT video_id, comment_id AS top_comment_id, like_count AS top_likes FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC NULLS LAST, comment_id ASC) AS rn FROM rows
  ) WHERE rn = 1
)
SELECT r.video_id, count(DISTINCT r.comment_id) AS comments, CAST(sum(coalesce(r.like_count, 0)) AS BIGINT) AS total_likes,
  t.top_comment_id, t.top_likes
FROM rows r JOIN top t ON r.video_id = t.video_id
GROUP BY r.video_id, t.top_comment_id, t.top_likes
