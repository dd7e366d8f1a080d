-- Per pair of regions with common videos, how alike their charts are and which had shared videos first.
WITH charted AS (
  SELECT id AS video, split_part(file_path, '/', 3) AS region, min(split_part(file_path, '/', 2)) AS first
  FROM video_charts WHERE id IS NOT NULL AND split_part(file_path, '/', 3) <> 'GL'
  GROUP BY ALL
),
sizes AS (SELECT region, count(*) AS n FROM charted GROUP BY region)
SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared_videos,
  count(*) / (any_value(m.n) + any_value(o.n) - count(*))::DOUBLE AS similarity,
  count(*) FILTER (a.first < b.first) AS a_first, count(*) FILTER (b.first < a.first) AS b_first
FROM charted a JOIN charted b ON a.video = b.video AND a.region < b.region
JOIN sizes m ON m.region = a.region JOIN sizes o ON o.region = b.region
GROUP BY a.region, b.region
