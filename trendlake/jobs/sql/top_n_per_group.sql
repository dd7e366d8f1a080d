-- The ten most viewed entries of each chart; non-numeric counts last, ties to the earlier position.
WITH entries AS (
  SELECT DISTINCT ON (file_path, position) file_path, position, id,
    CASE WHEN regexp_full_match(statistics.viewCount, '[+-]?[0-9]+') THEN TRY_CAST(statistics.viewCount AS BIGINT) END AS view_count
  FROM video_charts
), ranked AS (
  SELECT CAST(split_part(file_path, '/', 2) AS DATE) AS run_date, split_part(file_path, '/', 3) AS region_code,
    row_number() OVER (PARTITION BY split_part(file_path, '/', 2), split_part(file_path, '/', 3)
      ORDER BY view_count DESC NULLS LAST, position ASC) AS rank,
    id AS video_id, view_count, position
  FROM entries
)
SELECT run_date, region_code, CAST(rank AS INTEGER) AS rank, video_id, view_count, position FROM ranked WHERE rank <= 10
