SELECT poll_id, chart_position,
    coalesce(item.id, '') AS id,
    coalesce(item.snippet.title, 'Video cabronsisimo') AS title,
    'youtube' AS platform,
    coalesce(try_cast(item.statistics.viewCount AS BIGINT), 0) AS view_count,
    coalesce(try_cast(item.statistics.likeCount AS BIGINT), 0) AS like_count,
    0::BIGINT AS dislike_count,
    coalesce(try_cast(item.statistics.commentCount AS BIGINT), 0) AS comment_count,
    region_code AS country,
    'Desconocida' AS locality,
    coalesce(substr(item.snippet.publishedAt, 1, 10), strftime(fetched_at, '%Y-%m-%d')) AS upload_date,
    coalesce(item.contentDetails.duration, 'PT0S') AS duration,
    strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS extraction_date
FROM ({{listed_items}})
WHERE NOT is_bad
