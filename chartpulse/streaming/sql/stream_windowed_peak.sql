SELECT date_trunc('minute', arrived_at) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    id, title, max(score) AS score_actual
FROM ({{scored_messages}})
GROUP BY ALL
