-- The earliest region-list fetch as code and name, plus the ('GL', 'Global') row.
SELECT snippet.gl AS region_code, snippet.name AS region_name FROM region_lists
WHERE fetched_on = (SELECT min(fetched_on) FROM region_lists)
UNION ALL SELECT 'GL', 'Global'
