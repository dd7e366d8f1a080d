-- Per run date, table and rule: rows failing the rule (zeros included) and the table's rows.
WITH v AS (
  SELECT CAST(split_part(file_path, '/', 2) AS DATE) AS run_date, count(*) AS rows,
    count(*) - count(DISTINCT (file_path, position)) AS exact_repeat,
    count(*) FILTER (WHERE id IS NULL) AS null_video_id,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(statistics.viewCount, '[0-9]+'), false)) AS bad_view_count,
    count(*) FILTER (WHERE statistics.likeCount IS NULL) AS null_like_count,
    count(*) FILTER (WHERE statistics.commentCount IS NULL) AS null_comment_count,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(snippet.categoryId, '[0-9]+'), false)) AS bad_category,
    count(*) FILTER (WHERE snippet.publishedAt IS NULL) AS null_published_at,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(contentDetails.duration, 'P([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+S)?)?')
                                        AND regexp_matches(contentDetails.duration, '[0-9]'), false)) AS bad_duration
  FROM video_charts GROUP BY 1
), c AS (
  SELECT CAST(split_part(file_path, '/', 2) AS DATE) AS run_date, count(*) AS rows,
    count(*) - count(DISTINCT (file_path, position)) AS exact_repeat,
    count(*) FILTER (WHERE snippet.topLevelComment.id IS NULL) AS null_comment_id,
    count(*) FILTER (WHERE snippet.videoId IS NULL) AS null_video_id,
    count(*) FILTER (WHERE snippet.topLevelComment.snippet.likeCount IS NULL) AS null_like_count,
    count(*) FILTER (WHERE snippet.topLevelComment.snippet.authorDisplayName IS NULL) AS null_author,
    count(*) FILTER (WHERE snippet.topLevelComment.snippet.textOriginal IS NULL
                        OR regexp_full_match(snippet.topLevelComment.snippet.textOriginal, '\s*')) AS empty_text
  FROM comment_threads GROUP BY 1
)
SELECT run_date, 'video_charts' AS table_name, rule, CAST(failures AS BIGINT) AS failures, CAST(rows AS BIGINT) AS rows
FROM v UNPIVOT (failures FOR rule IN (null_video_id, bad_view_count, null_like_count, null_comment_count,
  bad_category, null_published_at, bad_duration, exact_repeat))
UNION ALL
SELECT run_date, 'comment_threads', rule, CAST(failures AS BIGINT), CAST(rows AS BIGINT)
FROM c UNPIVOT (failures FOR rule IN (null_comment_id, null_video_id, null_like_count, null_author, empty_text, exact_repeat))
