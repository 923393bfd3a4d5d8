-- DuckDB's lower() knows neither the dotted capital I nor the final sigma.
WITH sightings AS (
    SELECT DISTINCT [country] AS region, event_time::DATE AS event_date, id, regexp_extract_all(
        lower(regexp_replace(replace(title, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
        '[\pL\pM]+'
    ) AS terms
    FROM historical_events
    WHERE id IS NOT NULL AND title IS NOT NULL
), shifted AS (
    SELECT region, event_date + days_ago::INTEGER AS event_date, days_ago, id, terms
    FROM sightings, range(8) AS lags(days_ago)
), totals AS (
    SELECT region, event_date, count(DISTINCT id) FILTER (days_ago = 0) AS all_videos,
        count(DISTINCT id) FILTER (days_ago > 0) AS all_earlier
    FROM shifted GROUP BY ALL
), counts AS (
    SELECT region, event_date, term, count(DISTINCT id) FILTER (days_ago = 0) AS videos,
        count(DISTINCT id) FILTER (days_ago > 0) AS earlier_videos
    FROM (SELECT *, unnest(terms) AS term FROM shifted) GROUP BY ALL
), lifted AS (
    SELECT *, videos * (all_earlier + 1) / (all_videos * (earlier_videos + 1)) AS lift
    FROM counts JOIN totals USING (region, event_date)
    WHERE videos >= 2
)
SELECT region[1] AS country, event_date,
    row_number() OVER (
        PARTITION BY region, event_date ORDER BY lift DESC, videos DESC, term
    )::INTEGER AS place,
    term, videos, earlier_videos, lift
FROM lifted
WHERE lift > 1
QUALIFY place <= 10
