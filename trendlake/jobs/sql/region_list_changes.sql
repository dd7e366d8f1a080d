-- What each region-list fetch added, removed or renamed against the fetch before it.
WITH names AS (
  SELECT fetched_on, snippet.gl AS region_code, min(snippet.name) AS name
  FROM region_lists WHERE snippet.gl IS NOT NULL GROUP BY 1, 2
), fetches AS (
  SELECT fetched_on, lead(fetched_on) OVER (ORDER BY fetched_on) AS next_fetch
  FROM (SELECT DISTINCT fetched_on FROM region_lists)
), prev AS (
  SELECT f.next_fetch AS fetched_on, n.region_code, n.name AS old_name
  FROM names n JOIN fetches f ON n.fetched_on = f.fetched_on WHERE f.next_fetch IS NOT NULL
), cur AS (SELECT fetched_on, region_code, name AS new_name FROM names),
both_sides AS (
  SELECT coalesce(c.fetched_on, p.fetched_on) AS fetched_on, coalesce(c.region_code, p.region_code) AS region_code,
    c.region_code IS NOT NULL AS in_cur, p.region_code IS NOT NULL AS in_prev, p.old_name, c.new_name
  FROM cur c FULL OUTER JOIN prev p ON c.fetched_on = p.fetched_on AND c.region_code = p.region_code
)
SELECT fetched_on, region_code,
  CASE WHEN in_cur AND NOT in_prev THEN 'added' WHEN in_prev AND NOT in_cur THEN 'removed' ELSE 'renamed' END AS change,
  old_name, new_name
FROM both_sides WHERE NOT (in_cur AND in_prev) OR old_name IS DISTINCT FROM new_name
