SELECT window_start, id,
    first(view_count ORDER BY arrived_at, topic_partition, msg_offset) AS first_views,
    last(view_count ORDER BY arrived_at, topic_partition, msg_offset) AS last_views,
    last_views - first_views AS views_gained
FROM (
    SELECT *, date_trunc('minute', arrived_at) - to_minutes(unnest(range(5))) AS window_start
    FROM ({{scored_messages}})
    WHERE id IS NOT NULL AND view_count > 0
)
GROUP BY window_start, id
