WITH edits AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER w AS edited
    FROM ({{scored_snapshots}})
    WHERE id IS NOT NULL AND title IS NOT NULL AND view_count > 0
    WINDOW w AS (PARTITION BY id ORDER BY event_time, snapshot_id)
), numbered AS (
    SELECT *, count(*) FILTER (edited) OVER (PARTITION BY id ORDER BY event_time, snapshot_id) AS n
    FROM edits
), versions AS (
    SELECT id, n, title, min(event_time) AS since,
        (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 3.6e9 AS hours_seen,
        last(view_count ORDER BY event_time, snapshot_id)
            - first(view_count ORDER BY event_time, snapshot_id) AS gained
    FROM numbered
    GROUP BY id, n, title
)
SELECT a.id, a.n AS edit_no, b.since AS edited_at, a.title AS old_title, b.title AS new_title,
    CASE WHEN a.hours_seen >= 1 THEN a.gained / a.hours_seen END AS old_rate,
    CASE WHEN b.hours_seen >= 1 THEN b.gained / b.hours_seen END AS new_rate
FROM versions a JOIN versions b ON b.id = a.id AND b.n = a.n + 1
