SELECT (4 - grouping(anio) - grouping(mes) - grouping(nombre) - grouping(country))::INTEGER AS depth,
    anio, mes, nombre, country, count(*) AS facts, count(DISTINCT id_video) AS videos,
    sum(engagement_score)::BIGINT AS total, avg(engagement_score) AS mean_score
FROM fact_engagement
JOIN dim_video USING (id_video) JOIN dim_fecha USING (id_fecha) JOIN dim_plataforma USING (id_plataforma)
GROUP BY ROLLUP (anio, mes, nombre, country)
HAVING facts > 0
