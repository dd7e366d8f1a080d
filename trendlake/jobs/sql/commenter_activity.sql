-- Per author (one leading @ removed): distinct comments, videos, runs and the best like count.
WITH rows AS (
  SELECT regexp_replace(snippet.topLevelComment.snippet.authorDisplayName, '^@', '') AS author,
    snippet.topLevelComment.id AS comment_id, snippet.videoId AS video_id,
    split_part(file_path, '/', 2) AS run, snippet.topLevelComment.snippet.likeCount AS like_count
  FROM comment_threads
)
SELECT author, count(DISTINCT comment_id) AS comments, count(DISTINCT video_id) AS videos,
  count(DISTINCT run) AS runs, max(like_count) AS max_likes
FROM rows WHERE author IS NOT NULL AND comment_id IS NOT NULL GROUP BY author
