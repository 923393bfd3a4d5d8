SELECT row_number() OVER (ORDER BY total_engagement DESC, title DESC NULLS LAST)::INTEGER AS place, *
FROM (
    SELECT title, sum(engagement_score)::BIGINT AS total_engagement
    FROM fact_engagement JOIN dim_video USING (id_video)
    WHERE engagement_score IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
