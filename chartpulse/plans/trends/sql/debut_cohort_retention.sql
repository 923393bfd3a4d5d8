WITH debuts AS (
    SELECT id, min(event_time)::DATE AS debut_date FROM historical_events WHERE id <> '' GROUP BY id
), cohorts AS (
    SELECT debut_date, count(*) AS size FROM debuts GROUP BY debut_date
)
SELECT debut_date, (event_time::DATE - debut_date)::INTEGER AS days_later,
    count(DISTINCT id) AS videos, count(DISTINCT id) / size AS retained_share
FROM historical_events JOIN debuts USING (id) JOIN cohorts USING (debut_date)
GROUP BY debut_date, days_later, size
