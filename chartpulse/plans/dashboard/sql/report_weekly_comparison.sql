WITH weeks AS (
    SELECT date_trunc('week', fecha)::DATE AS week_start, count(*) AS facts,
        sum(coalesce(engagement_score, 0))::BIGINT AS total
    FROM fact_engagement JOIN dim_fecha USING (id_fecha)
    WHERE fecha IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, p.total AS previous_total, (w.total - p.total) / nullif(p.total, 0) AS change_ratio
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7
