SELECT id, last(title ORDER BY arrived_at, topic_partition, msg_offset) AS title,
    last(score ORDER BY date_trunc('minute', arrived_at), score) FILTER (score IS NOT NULL) AS score,
    max(arrived_at) AS last_seen
FROM ({{scored_messages}})
WHERE id IS NOT NULL
GROUP BY id
HAVING last_seen >= (SELECT max(arrived_at) FROM topic_messages) - INTERVAL 60 MINUTE
