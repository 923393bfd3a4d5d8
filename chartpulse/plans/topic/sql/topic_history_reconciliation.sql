WITH records AS (
    SELECT event_time, bool_or(side = 'topic') AS in_topic, bool_or(side = 'history') AS in_history
    FROM (
        SELECT id, country, extraction_date, event_time, 'topic' AS side FROM ({{scored_messages}})
        UNION ALL
        SELECT id, country, extraction_date, event_time, 'history' FROM historical_events
    )
    WHERE id IS NOT NULL AND event_time BETWEEN (SELECT min(event_time) FROM topic_messages)
        AND (SELECT max(event_time) FROM historical_events)
    GROUP BY id, country, extraction_date, event_time
)
SELECT date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (in_topic AND in_history) AS in_both,
    count(*) FILTER (NOT in_history) AS topic_only,
    count(*) FILTER (NOT in_topic) AS history_only
FROM records
GROUP BY ALL
