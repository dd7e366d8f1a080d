-- Chart directories (other than GL) whose region is missing from the list in force at that run.
WITH dirs AS (
  SELECT CAST(split_part(file_path, '/', 2) AS DATE) AS run_date, split_part(file_path, '/', 3) AS region_code,
    count(DISTINCT position) AS entries
  FROM video_charts WHERE split_part(file_path, '/', 3) <> 'GL' GROUP BY 1, 2
), in_force AS (
  SELECT d.*, (SELECT max(fetched_on) FROM region_lists l WHERE l.fetched_on <= d.run_date) AS fetched_on FROM dirs d
)
SELECT run_date, region_code, entries FROM in_force a
WHERE a.fetched_on IS NULL OR NOT EXISTS (
  SELECT 1 FROM region_lists l WHERE l.fetched_on = a.fetched_on AND l.snippet.gl = a.region_code)
