-- Per valid requested collect date: expected regions (list in force plus GL) with no chart file.
WITH req AS (
  SELECT DISTINCT CAST(run_date AS DATE) AS run_date FROM run_requests
  WHERE stage = 'collect' AND regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(run_date AS DATE) IS NOT NULL AND strftime(TRY_CAST(run_date AS DATE), '%Y-%m-%d') = run_date
), in_force AS (
  SELECT r.run_date, (SELECT max(fetched_on) FROM region_lists l WHERE l.fetched_on <= r.run_date) AS fetched_on FROM req r
), expected AS (
  SELECT DISTINCT a.run_date, l.snippet.gl AS region_code FROM in_force a JOIN region_lists l ON l.fetched_on = a.fetched_on
  WHERE l.snippet.gl IS NOT NULL
  UNION SELECT run_date, 'GL' FROM in_force
), captured AS (
  SELECT DISTINCT CAST(split_part(file_path, '/', 2) AS DATE) AS run_date, split_part(file_path, '/', 3) AS region_code
  FROM video_charts WHERE split_part(file_path, '/', -1) = 'videos.json'
)
SELECT e.run_date, e.region_code FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM captured c WHERE c.run_date = e.run_date AND c.region_code = e.region_code)
