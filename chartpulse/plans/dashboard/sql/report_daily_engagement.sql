SELECT fecha, sum(engagement_score)::BIGINT AS total,
    row_number() OVER (ORDER BY fecha NULLS LAST)::INTEGER AS place
FROM fact_engagement JOIN dim_fecha USING (id_fecha)
GROUP BY fecha
