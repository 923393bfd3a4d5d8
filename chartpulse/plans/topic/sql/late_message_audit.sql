WITH marked AS (
    SELECT *, max(event_time) OVER (
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark
    FROM (SELECT DISTINCT * FROM topic_messages)
)
SELECT topic_partition, msg_offset, high_mark,
    epoch_us(high_mark) - epoch_us(event_time) AS behind_micros,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= high_mark - INTERVAL 2 MINUTE AS window_closed
FROM marked
WHERE event_time < high_mark - INTERVAL 2 MINUTE
