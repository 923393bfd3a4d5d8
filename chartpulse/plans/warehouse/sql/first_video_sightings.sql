-- Each video with the attributes of its earliest row.
SELECT id AS youtube_id, title, country, duration
FROM historical_events
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time, snapshot_id) = 1
