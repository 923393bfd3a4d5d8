SELECT topic_partition,
    lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER w - 1 AS missing_count,
    lag(arrived_at) OVER w AS gap_opened_at, arrived_at AS gap_closed_at
FROM (SELECT DISTINCT * FROM topic_messages)
WINDOW w AS (PARTITION BY topic_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
