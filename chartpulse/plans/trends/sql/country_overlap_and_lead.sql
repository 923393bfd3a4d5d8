WITH debuts AS (
    SELECT id, country, epoch_us(min(event_time)) AS debut, count(*) OVER (PARTITION BY country) AS size
    FROM historical_events
    WHERE id IS NOT NULL AND country IS NOT NULL
    GROUP BY id, country
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_videos,
    count(*) / (a.size + b.size - count(*)) AS jaccard,
    count(*) FILTER (a.debut < b.debut) AS a_first, count(*) FILTER (b.debut < a.debut) AS b_first,
    median(b.debut - a.debut) / 1e6 AS median_lead_seconds
FROM debuts a JOIN debuts b ON a.id = b.id AND a.country < b.country
GROUP BY a.country, b.country, a.size, b.size
