-- Each chart entry as a comment request, flagged when its comments_<ordinal>.json exists.
WITH entries AS (
  SELECT DISTINCT ON (file_path, position) file_path, position, id FROM video_charts
), files AS (
  SELECT DISTINCT split_part(file_path, '/', 2) AS run, split_part(file_path, '/', 3) AS region_code,
    TRY_CAST(regexp_extract(split_part(file_path, '/', -1), '^comments_([0-9]+)\.json$', 1) AS INTEGER) AS ordinal
  FROM comment_threads
)
SELECT CAST(split_part(e.file_path, '/', 2) AS DATE) AS run_date, split_part(e.file_path, '/', 3) AS region_code,
  e.position AS ordinal, e.id AS video_id,
  EXISTS (SELECT 1 FROM files f WHERE f.run = split_part(e.file_path, '/', 2)
          AND f.region_code = split_part(e.file_path, '/', 3) AND f.ordinal = e.position) AS comments_found
FROM entries e
