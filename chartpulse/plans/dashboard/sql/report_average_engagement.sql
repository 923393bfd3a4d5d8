SELECT avg(engagement_score) AS promedio, format('{:,}', round_even(promedio, 0)::BIGINT) AS label
FROM fact_engagement
