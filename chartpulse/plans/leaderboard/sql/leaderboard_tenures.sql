WITH boards AS ({{leaderboard_hourly_replay}}),
last_seen AS (
    SELECT title, max(event_time) AS last_seen FROM historical_events GROUP BY ALL
)
SELECT title, count(*) AS hours, count(*) FILTER (as_of > last_seen + INTERVAL 1 HOUR) AS stale_hours,
    min(place) AS best_place, min(as_of) AS first_as_of, max(as_of) AS last_as_of
FROM boards JOIN last_seen USING (title)
GROUP BY ALL
