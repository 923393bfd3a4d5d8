WITH versions AS ({{video_title_versions}}), facts AS (
    SELECT id, event_time, score
    FROM ({{scored_snapshots}})
    WHERE id IS NOT NULL AND fecha IS NOT NULL AND platform IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fecha, platform ORDER BY event_time, snapshot_id) = 1
)
SELECT facts.id, coalesce(version_no, 0) AS version_no, title, valid_from, current_title,
    count(*) AS facts, try_cast(sum(score) AS BIGINT) AS total_engagement
FROM facts
LEFT JOIN (SELECT id, arg_max(title, version_no) AS current_title FROM versions GROUP BY id) USING (id)
LEFT JOIN versions ON versions.id = facts.id
    AND valid_from <= event_time AND event_time < coalesce(valid_to, 'infinity')
GROUP BY 1, 2, 3, 4, 5
