SELECT id, country, extraction_date, event_time, title, platform,
    view_count, like_count, comment_count, score AS engagement_score
FROM ({{scored_messages}}) m
WHERE id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM historical_events h
    WHERE h.id = m.id AND h.event_time = m.event_time AND h.country IS NOT DISTINCT FROM m.country
        AND h.extraction_date IS NOT DISTINCT FROM m.extraction_date
)
QUALIFY row_number() OVER (
    PARTITION BY id, country, extraction_date, event_time
    ORDER BY arrived_at, topic_partition, msg_offset
) = 1
