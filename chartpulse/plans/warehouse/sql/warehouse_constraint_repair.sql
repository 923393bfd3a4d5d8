WITH merged AS (
    SELECT id_fact, [f.id_video, f.id_fecha, f.id_plataforma] AS stored_keys,
        v.kept AS id_video, d.kept AS id_fecha, p.kept AS id_plataforma
    FROM fact_engagement f
    LEFT JOIN (
        SELECT id_video AS id, if(youtube_id IS NULL, id, min(id) OVER (PARTITION BY youtube_id)) AS kept
        FROM dim_video
    ) v ON v.id = f.id_video
    LEFT JOIN (
        SELECT id_fecha AS id, if(fecha IS NULL, id, min(id) OVER (PARTITION BY fecha)) AS kept
        FROM dim_fecha
    ) d ON d.id = f.id_fecha
    LEFT JOIN (
        SELECT id_plataforma AS id, if(nombre IS NULL, id, min(id) OVER (PARTITION BY nombre)) AS kept
        FROM dim_plataforma
    ) p ON p.id = f.id_plataforma
)
SELECT id_fact, id_video, id_fecha, id_plataforma,
    CASE WHEN id_video IS NULL OR id_fecha IS NULL OR id_plataforma IS NULL THEN 'rejected'
        WHEN id_fact > min(id_fact) OVER (PARTITION BY id_video, id_fecha, id_plataforma) THEN 'duplicate'
        WHEN stored_keys <> [id_video, id_fecha, id_plataforma] THEN 'repointed'
        ELSE 'kept' END AS outcome
FROM merged
