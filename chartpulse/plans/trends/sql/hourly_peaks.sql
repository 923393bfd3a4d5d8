-- Each video's highest score and view count per hour, among its rows with views.
SELECT id, date_trunc('hour', event_time) AS hour_start, epoch(hour_start)::BIGINT // 3600 AS hour_no,
    max(score) AS peak_score, max(view_count) AS views
FROM ({{scored_snapshots}})
WHERE id IS NOT NULL AND view_count > 0
GROUP BY ALL
