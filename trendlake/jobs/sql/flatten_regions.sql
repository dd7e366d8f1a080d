-- Region code and name of every region-list row, with its fetch date.
SELECT fetched_on, snippet.gl AS region_code, snippet.name AS region_name
FROM region_lists
