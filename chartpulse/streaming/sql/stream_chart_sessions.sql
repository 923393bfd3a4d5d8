WITH pauses AS (
    SELECT *, arrived_at > lag(arrived_at) OVER w + INTERVAL 5 MINUTE AS returns
    FROM ({{scored_messages}})
    WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id, country ORDER BY arrived_at)
)
SELECT id, country, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    count(*) AS messages, max(score) AS peak_score
FROM (
    SELECT *, count(*) FILTER (returns) OVER (PARTITION BY id, country ORDER BY arrived_at) AS stay
    FROM pauses
)
GROUP BY id, country, stay
