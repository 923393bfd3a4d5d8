SELECT platform,
    CASE WHEN coalesce(duration, 0) <= 0 THEN 'unknown' WHEN duration <= 60 THEN 'short'
        WHEN duration <= 1200 THEN 'medium' ELSE 'long' END AS length_band,
    count(*) AS videos, sum(like_count) / sum(view_count) AS like_rate,
    sum(comment_count) / sum(view_count) AS comment_rate, avg(score) AS mean_score
FROM (
    SELECT * FROM ({{scored_snapshots}})
    WHERE id IS NOT NULL AND view_count > 0
    QUALIFY row_number() OVER (PARTITION BY id, platform ORDER BY event_time DESC, snapshot_id DESC) = 1
)
GROUP BY ALL
