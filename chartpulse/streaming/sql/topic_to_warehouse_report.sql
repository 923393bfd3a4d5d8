SELECT fecha, count(*) AS facts, sum(score)::BIGINT AS total
FROM (
    SELECT * FROM ({{scored_messages}})
    WHERE id IS NOT NULL AND fecha IS NOT NULL AND platform IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, fecha, platform ORDER BY event_time, topic_partition, msg_offset
    ) = 1
)
GROUP BY fecha
