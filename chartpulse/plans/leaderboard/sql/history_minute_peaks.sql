SELECT date_trunc('minute', event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end, id, title, max(score) AS score_actual
FROM ({{scored_snapshots}})
GROUP BY ALL
