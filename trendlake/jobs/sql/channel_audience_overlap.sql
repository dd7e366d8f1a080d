-- Per pair of channels with common comment authors, their number and share of the joint audience.
WITH audience AS (
  SELECT DISTINCT snippet.topLevelComment.snippet.channelId AS channel,
    regexp_replace(snippet.topLevelComment.snippet.authorDisplayName, '^@', '') AS author
  FROM comment_threads
  WHERE snippet.topLevelComment.snippet.channelId IS NOT NULL
    AND snippet.topLevelComment.snippet.authorDisplayName IS NOT NULL
),
sizes AS (SELECT channel, count(*) AS n FROM audience GROUP BY channel)
SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared_authors,
  count(*) / (any_value(m.n) + any_value(o.n) - count(*))::DOUBLE AS overlap
FROM audience a JOIN audience b ON a.author = b.author AND a.channel < b.channel
JOIN sizes m ON m.channel = a.channel JOIN sizes o ON o.channel = b.channel
GROUP BY a.channel, b.channel
