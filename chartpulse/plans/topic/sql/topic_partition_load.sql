SELECT date_trunc('hour', arrived_at) AS hour_start, topic_partition, count(*) AS deliveries,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
    avg(epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS mean_delay_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share
FROM topic_messages
GROUP BY hour_start, topic_partition
