-- Every item of every answered poll, with its place and whether it is bad.
SELECT *,
    item IS NULL OR NOT (
        regexp_full_match(coalesce(item.statistics.viewCount, '0'), '[0-9]{1,18}')
        AND regexp_full_match(coalesce(item.statistics.likeCount, '0'), '[0-9]{1,18}')
        AND regexp_full_match(coalesce(item.statistics.commentCount, '0'), '[0-9]{1,18}')
    ) AS is_bad
FROM (
    SELECT poll_id, extractor_id, region_code, fetched_at,
        generate_subscripts(items, 1)::INTEGER AS chart_position, unnest(items) AS item
    FROM chart_polls
    WHERE http_status = 200
)
