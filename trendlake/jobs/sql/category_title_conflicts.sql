-- Category ids whose trimmed title differs between regions, with the title most regions carry.
WITH rows AS (
  SELECT TRY_CAST(id AS INTEGER) AS category_id, split_part(split_part(file_path, '/', -1), '.', 1) AS region_code,
    regexp_replace(snippet.title, '^\s+|\s+$', '', 'g') AS title
  FROM category_lists
  WHERE regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL AND snippet.title IS NOT NULL
), per_id AS (
  SELECT category_id, count(DISTINCT title) AS titles, count(DISTINCT region_code) AS regions FROM rows GROUP BY 1
), common AS (
  SELECT category_id, title AS most_common_title FROM (
    SELECT category_id, title, row_number() OVER (PARTITION BY category_id ORDER BY count(DISTINCT region_code) DESC, title ASC) AS rn
    FROM rows GROUP BY category_id, title) WHERE rn = 1
)
SELECT p.category_id, p.titles, p.regions, c.most_common_title
FROM per_id p JOIN common c ON p.category_id = c.category_id WHERE p.titles >= 2
