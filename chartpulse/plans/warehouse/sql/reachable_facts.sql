-- The stored facts that natural keys resolve to, with those keys.
SELECT youtube_id, fecha, nombre, id_fact, engagement_score
FROM fact_engagement
JOIN (SELECT youtube_id, min(id_video) AS id_video FROM dim_video GROUP BY ALL) USING (id_video)
JOIN (SELECT fecha, min(id_fecha) AS id_fecha FROM dim_fecha GROUP BY ALL) USING (id_fecha)
JOIN (SELECT nombre, min(id_plataforma) AS id_plataforma FROM dim_plataforma GROUP BY ALL)
    USING (id_plataforma)
