WITH places AS (
    SELECT region_code, item.id AS id, poll_id, fetched_at, min(chart_position) AS chart_position
    FROM ({{listed_items}})
    WHERE item.id IS NOT NULL
    GROUP BY ALL
)
SELECT region_code, id, count(*) AS polls, count(*) FILTER (chart_position = 1) AS polls_at_top,
    min(chart_position) AS best_position, avg(chart_position) AS mean_position,
    min(fetched_at) AS first_listed, max(fetched_at) AS last_listed
FROM places
GROUP BY ALL
