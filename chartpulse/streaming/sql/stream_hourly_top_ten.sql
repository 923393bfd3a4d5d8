SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY peak_score DESC, id)::INTEGER AS place,
    id, peak_score
FROM (
    SELECT date_trunc('hour', arrived_at) AS hour_start, id, max(score) AS peak_score
    FROM ({{scored_messages}})
    WHERE id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
