WITH cells AS (
    SELECT platform, fecha, count(*) AS row_count, max(view_count) AS views,
        first(snapshot_id ORDER BY view_count DESC, snapshot_id) AS snapshot_id
    FROM ({{dated_history}})
    GROUP BY ALL
)
SELECT request_id, coalesce(sum(c.row_count), 0)::BIGINT AS row_count, max(views) AS top_views,
    first(snapshot_id ORDER BY views DESC, snapshot_id) AS top_snapshot_id
FROM explorer_requests LEFT JOIN cells c
    ON (date_from IS NULL OR date_to IS NULL OR fecha BETWEEN date_from AND date_to)
    AND (coalesce(len(platforms), 0) = 0 OR list_contains(platforms, platform)
        OR platform IS NULL AND list_count(platforms) < len(platforms))
GROUP BY request_id
