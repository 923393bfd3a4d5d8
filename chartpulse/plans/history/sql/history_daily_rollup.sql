SELECT id, event_date, count(*) AS snapshots, count(DISTINCT country) AS countries,
    first(view_count ORDER BY event_time, snapshot_id) AS first_views,
    last(view_count ORDER BY event_time, snapshot_id) AS last_views,
    max(score) AS peak_score
FROM ({{scored_snapshots}})
WHERE id IS NOT NULL
GROUP BY ALL
