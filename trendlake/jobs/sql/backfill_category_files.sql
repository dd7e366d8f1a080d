-- Item ids of the latest region-list fetch that have no category file.
SELECT DISTINCT id AS region_code FROM region_lists
WHERE fetched_on = (SELECT max(fetched_on) FROM region_lists) AND id IS NOT NULL
  AND id NOT IN (SELECT DISTINCT split_part(split_part(file_path, '/', -1), '.', 1) FROM category_lists)
