WITH latest AS (
    SELECT id AS youtube_id, fecha, platform AS nombre, view_count, like_count, comment_count, score
    FROM ({{scored_snapshots}})
    WHERE id IS NOT NULL AND fecha IS NOT NULL AND platform IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, fecha, platform ORDER BY event_time DESC, snapshot_id DESC
    ) = 1
)
SELECT youtube_id, fecha, nombre, f.id_fact AS stored_id, f.engagement_score AS old_score,
    view_count, like_count, comment_count, score AS engagement_score
FROM latest LEFT JOIN ({{reachable_facts}}) f USING (youtube_id, fecha, nombre)
