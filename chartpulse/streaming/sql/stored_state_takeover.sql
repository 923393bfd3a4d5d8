WITH history AS (
    SELECT id, platform, event_time, snapshot_id,
        {{strict_upload_date}} AS fecha, {{engagement_score}} AS score
    FROM historical_events
    UNION ALL BY NAME
    SELECT id, platform, event_time, arrived_at, topic_partition, msg_offset, fecha, score
    FROM ({{scored_messages}}) AS sent
    ANTI JOIN historical_events AS kept ON kept.event_time = sent.event_time
        AND kept.id IS NOT DISTINCT FROM sent.id AND kept.country IS NOT DISTINCT FROM sent.country
        AND kept.extraction_date IS NOT DISTINCT FROM sent.extraction_date
), added_facts AS (
    SELECT score FROM (
        SELECT id AS youtube_id, fecha, platform AS nombre, score
        FROM history
        WHERE id IS NOT NULL AND fecha IS NOT NULL AND platform IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, fecha, platform
            ORDER BY event_time, snapshot_id NULLS LAST, arrived_at, topic_partition, msg_offset
        ) = 1
    ) ANTI JOIN ({{reachable_facts}}) USING (youtube_id, fecha, nombre)
)
SELECT 'historical_events' AS table_name, count(*) AS row_count,
    try_cast(sum(score) AS BIGINT) AS total_score
FROM history
UNION ALL SELECT 'board_entries', count(*), try_cast(sum(score) AS BIGINT)
FROM ({{stream_leaderboard_upsert}})
UNION ALL SELECT 'fact_engagement', count(*), try_cast(sum(score) AS BIGINT)
FROM (FROM added_facts UNION ALL SELECT engagement_score FROM fact_engagement)
UNION ALL SELECT 'dim_video', count(DISTINCT id) + (SELECT count(*) FROM dim_video), NULL
FROM history ANTI JOIN dim_video ON id = youtube_id
UNION ALL SELECT 'dim_fecha', count(DISTINCT fecha) + (SELECT count(*) FROM dim_fecha), NULL
FROM history ANTI JOIN dim_fecha USING (fecha)
UNION ALL SELECT 'dim_plataforma', count(DISTINCT platform) + (SELECT count(*) FROM dim_plataforma), NULL
FROM history ANTI JOIN dim_plataforma ON platform = nombre
