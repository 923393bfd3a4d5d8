SELECT date_trunc('minute', arrived_at) AS window_start, sum(copies)::BIGINT AS deliveries,
    count(*) AS messages, count(*) FILTER (doc IS NULL) AS unreadable,
    count(*) FILTER (arrived_at > event_time + INTERVAL 2 MINUTE) AS delayed,
    sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes,
    max(epoch_us(arrived_at) - epoch_us(event_time)) AS max_delay_micros
FROM ({{message_documents}})
JOIN (SELECT topic_partition, msg_offset, count(*) AS copies FROM topic_messages GROUP BY ALL)
    USING (topic_partition, msg_offset)
GROUP BY ALL
