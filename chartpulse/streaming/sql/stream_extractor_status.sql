WITH extractors AS (
    SELECT extractor_id, region_code, fetched_at AS last_poll_at, http_status AS last_http_status,
        max(CASE WHEN http_status = 200 AND len(items) > 0 THEN fetched_at END)
            OVER (PARTITION BY extractor_id) AS last_chart_at,
        max(fetched_at) OVER () - INTERVAL 2 MINUTE AS overdue
    FROM chart_polls
    QUALIFY row_number() OVER (PARTITION BY extractor_id ORDER BY fetched_at DESC, poll_id DESC) = 1
)
SELECT * EXCLUDE (overdue),
    CASE
        WHEN last_chart_at > overdue THEN 'healthy'
        WHEN last_poll_at <= overdue THEN 'silent'
        WHEN last_http_status = 403 THEN 'out_of_quota'
        ELSE 'failing'
    END AS state
FROM extractors
