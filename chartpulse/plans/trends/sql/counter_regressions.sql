SELECT snapshot_id, id, view_count,
    max(view_count) OVER (
        PARTITION BY id ORDER BY event_time, snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_peak,
    earlier_peak - view_count AS shortfall,
    CASE WHEN view_count = 0 THEN 'zeroed' WHEN 100 * shortfall::HUGEINT <= earlier_peak THEN 'minor'
        ELSE 'major' END AS kind
FROM ({{scored_snapshots}})
WHERE id IS NOT NULL
QUALIFY shortfall > 0
