-- The earliest row of each video, upload date and platform.
SELECT id AS youtube_id, fecha, platform AS nombre,
    view_count, like_count, comment_count, score AS engagement_score
FROM ({{scored_snapshots}})
WHERE id IS NOT NULL AND fecha IS NOT NULL AND platform IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, fecha, platform ORDER BY event_time, snapshot_id) = 1
