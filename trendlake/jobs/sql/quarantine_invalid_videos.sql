-- Distinct chart rows failing a snapshot rule, with the first rule broken.
WITH d AS (SELECT DISTINCT ON (file_path, position) * FROM video_charts)
SELECT file_path, position, CAST(split_part(file_path, '/', 2) AS DATE) AS run_date,
  split_part(file_path, '/', 3) AS region_code, id AS video_id,
  CASE WHEN id IS NULL THEN 'null_video_id'
       WHEN NOT coalesce(regexp_full_match(statistics.viewCount, '[0-9]+'), false) THEN 'bad_view_count'
       WHEN snippet.publishedAt IS NULL THEN 'null_published_at'
       WHEN NOT coalesce(regexp_full_match(snippet.categoryId, '[0-9]+'), false) THEN 'bad_category' END AS reason
FROM d
WHERE id IS NULL OR NOT coalesce(regexp_full_match(statistics.viewCount, '[0-9]+'), false)
   OR snippet.publishedAt IS NULL OR NOT coalesce(regexp_full_match(snippet.categoryId, '[0-9]+'), false)
