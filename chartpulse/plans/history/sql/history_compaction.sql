SELECT snapshot_id, id, event_time::DATE AS event_date, copies
FROM (
    SELECT * EXCLUDE (snapshot_id), min(snapshot_id) AS snapshot_id, count(*) AS copies
    FROM historical_events
    GROUP BY ALL
)
