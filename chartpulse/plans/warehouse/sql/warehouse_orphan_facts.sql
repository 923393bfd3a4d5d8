SELECT id_fact, column_name, if(missing_id IS NULL, 'null_key', 'orphan') AS problem, missing_id
FROM (
    SELECT id_fact, 'id_video' AS column_name, id_video AS missing_id
    FROM fact_engagement ANTI JOIN dim_video USING (id_video)
    UNION ALL
    SELECT id_fact, 'id_fecha', id_fecha FROM fact_engagement ANTI JOIN dim_fecha USING (id_fecha)
    UNION ALL
    SELECT id_fact, 'id_plataforma', id_plataforma
    FROM fact_engagement ANTI JOIN dim_plataforma USING (id_plataforma)
)
