SELECT platform, count(*) AS videos,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_wait,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_wait,
    avg(stay) AS mean_stay
FROM (
    SELECT platform, first(event_date - fecha ORDER BY event_time, snapshot_id)::INTEGER AS wait,
        count(DISTINCT event_date) AS stay
    FROM ({{scored_snapshots}})
    WHERE id IS NOT NULL AND platform IS NOT NULL AND fecha IS NOT NULL
    GROUP BY id, platform
)
GROUP BY platform
