SELECT title, count(DISTINCT id) AS videos, count(*) AS snapshots,
    count(*) FILTER (id <> previous_id) AS takeovers,
    last(id ORDER BY event_time, snapshot_id) AS last_id
FROM (
    SELECT *, lag(id) OVER (PARTITION BY title ORDER BY event_time, snapshot_id) AS previous_id
    FROM ({{scored_snapshots}})
    WHERE id IS NOT NULL AND title IS NOT NULL
)
GROUP BY title
HAVING videos > 1
