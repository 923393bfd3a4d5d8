SELECT * FROM (
    SELECT id AS youtube_id, fecha, platform AS nombre, view_count, score AS engagement_score
    FROM ({{scored_messages}})
    WHERE id IS NOT NULL AND fecha IS NOT NULL AND platform IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, fecha, platform ORDER BY arrived_at, topic_partition, msg_offset
    ) = 1
) ANTI JOIN ({{reachable_facts}}) USING (youtube_id, fecha, nombre)
