WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY youtube_id, nombre ORDER BY event_time, snapshot_id) AS n
    FROM ({{facts_then_and_now}})
)
SELECT youtube_id, nombre, count(*) AS facts, min(fecha) FILTER (n = 1) AS first_fecha,
    (sum(first_score) FILTER (n > 1))::BIGINT AS surplus_score
FROM numbered
GROUP BY youtube_id, nombre
HAVING count(*) > 1
