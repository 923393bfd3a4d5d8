SELECT country, event_date,
    row_number() OVER (PARTITION BY country, event_date ORDER BY peak_score DESC, id)::INTEGER AS place,
    id, title, peak_score
FROM (
    SELECT country, event_date, id, first(title ORDER BY score DESC, snapshot_id) AS title,
        max(score) AS peak_score
    FROM ({{scored_snapshots}})
    WHERE id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
