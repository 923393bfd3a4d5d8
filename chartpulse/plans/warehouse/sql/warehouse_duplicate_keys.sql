SELECT table_name, row_id, min(row_id) OVER w AS kept_id, count(*) OVER w AS copies
FROM (
    SELECT 'dim_video' AS table_name, id_video AS row_id, youtube_id AS natural_key FROM dim_video
    UNION ALL SELECT 'dim_fecha', id_fecha, fecha::VARCHAR FROM dim_fecha
    UNION ALL SELECT 'dim_plataforma', id_plataforma, nombre FROM dim_plataforma
    UNION ALL SELECT 'fact_engagement', id_fact, id_video || ' ' || id_fecha || ' ' || id_plataforma
        FROM fact_engagement
)
WHERE natural_key IS NOT NULL
WINDOW w AS (PARTITION BY table_name, natural_key)
QUALIFY row_id <> kept_id
