-- Each fact that a load makes of the history, with the score of its first and its latest row.
SELECT id AS youtube_id, fecha, platform AS nombre, event_time, snapshot_id, score AS first_score,
    first_value(score) OVER (
        PARTITION BY id, fecha, platform ORDER BY event_time DESC, snapshot_id DESC
    ) AS latest_score
FROM ({{scored_snapshots}})
WHERE id IS NOT NULL AND fecha IS NOT NULL AND platform IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, fecha, platform ORDER BY event_time, snapshot_id) = 1
