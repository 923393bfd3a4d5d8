SELECT snapshot_id, event_date,
    CASE WHEN event_date > max(event_date) OVER () - 7 THEN 'recent'
        WHEN row_number() OVER (alike ORDER BY event_time, snapshot_id) = 1 THEN 'first'
        WHEN row_number() OVER (alike ORDER BY event_time DESC, snapshot_id DESC) = 1 THEN 'last'
        WHEN row_number() OVER (alike ORDER BY view_count DESC, snapshot_id) = 1 THEN 'peak'
        ELSE 'archived' END AS outcome
FROM ({{scored_snapshots}})
WINDOW alike AS (PARTITION BY event_date, id, platform, country, upload_date)
