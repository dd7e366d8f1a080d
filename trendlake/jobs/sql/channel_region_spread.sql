-- Per run and channel: regions reached, and the global chart's share of its snapshots.
WITH snapshots AS (
  SELECT DISTINCT CAST(split_part(file_path, '/', 2) AS DATE) AS run_date, snippet.channelId AS channel_id,
    id AS video_id, split_part(file_path, '/', 3) AS region_code
  FROM video_charts WHERE id IS NOT NULL AND snippet.channelId IS NOT NULL
)
SELECT run_date, channel_id, count(DISTINCT region_code) FILTER (region_code <> 'GL') AS regions,
  count(*) FILTER (region_code = 'GL') / count(*) AS global_share
FROM snapshots GROUP BY run_date, channel_id
