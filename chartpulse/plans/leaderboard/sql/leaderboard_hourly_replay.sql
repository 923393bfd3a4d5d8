WITH entries AS (
    SELECT title, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS hour_end,
        last(score ORDER BY date_trunc('minute', event_time), score) AS score
    FROM ({{scored_snapshots}})
    WHERE title IS NOT NULL
    GROUP BY ALL
), boards AS (
    SELECT as_of, title, arg_max(score, hour_end) AS score
    FROM (SELECT DISTINCT hour_end AS as_of FROM entries) JOIN entries ON hour_end <= as_of
    GROUP BY ALL
)
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY score DESC, title DESC)::INTEGER AS place,
    title, score
FROM boards
QUALIFY place <= 10
