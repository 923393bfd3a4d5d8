WITH edits AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER w AS edited
    FROM ({{scored_snapshots}})
    WHERE id IS NOT NULL AND title IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY event_time, snapshot_id)
), numbered AS (
    SELECT *, count(*) FILTER (edited) OVER (PARTITION BY id ORDER BY event_time, snapshot_id) AS version_no
    FROM edits
)
SELECT id, version_no, title, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS snapshots
FROM numbered
GROUP BY id, version_no, title
