-- Comment rows whose comments_<i>.json does not belong to the video at chart position i.
WITH c AS (SELECT DISTINCT ON (file_path, position) * FROM comment_threads),
chart AS (
  SELECT DISTINCT ON (file_path, position) split_part(file_path, '/', 2) AS run, split_part(file_path, '/', 3) AS region_code,
    position, id FROM video_charts WHERE split_part(file_path, '/', -1) = 'videos.json'
), j AS (
  SELECT c.file_path, c.position, c.snippet.topLevelComment.id AS comment_id, c.snippet.videoId AS video_id,
    ch.id AS chart_video_id, ch.position IS NOT NULL AS listed
  FROM c LEFT JOIN chart ch ON ch.run = split_part(c.file_path, '/', 2) AND ch.region_code = split_part(c.file_path, '/', 3)
    AND ch.position = TRY_CAST(regexp_extract(split_part(c.file_path, '/', -1), '^comments_([0-9]+)\.json$', 1) AS INTEGER)
)
SELECT file_path, position, comment_id, video_id, chart_video_id FROM j
WHERE NOT listed OR chart_video_id IS NULL OR video_id IS NULL OR video_id <> chart_video_id
