WITH clocks AS (
    SELECT DISTINCT snapshot_id, country, event_time,
        CASE WHEN regexp_full_match(
                extraction_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z'
            ) AND extraction_date >= '0001'
            THEN try_cast(extraction_date AS TIMESTAMP) END AS clock
    FROM historical_events
), counted AS (
    SELECT country,
        floor((epoch_us(clock) - epoch_us(event_time)) / 900000000 + 0.5)::BIGINT * 15 AS skew_minutes,
        count(*) AS snapshots
    FROM clocks
    GROUP BY ALL
)
SELECT *, snapshots / sum(snapshots) OVER (PARTITION BY country) AS country_share FROM counted
