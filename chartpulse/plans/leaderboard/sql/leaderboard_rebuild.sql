WITH rebuilt AS (
    SELECT title, last(score ORDER BY date_trunc('minute', event_time), score) AS rebuilt_score,
        max(score) AS all_time_peak
    FROM ({{scored_snapshots}})
    WHERE title IS NOT NULL
    GROUP BY ALL
)
SELECT title, rebuilt_score, all_time_peak, score AS saved_score,
    CASE WHEN rebuilt_score IS NULL THEN 'board_only' WHEN score IS NULL THEN 'missing'
        WHEN score = rebuilt_score THEN 'current' ELSE 'stale' END AS status
FROM rebuilt FULL JOIN board_entries USING (title)
