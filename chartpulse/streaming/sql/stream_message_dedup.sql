SELECT event_time, sha256(value) AS value_sha256, topic_partition, msg_offset
FROM topic_messages
QUALIFY row_number() OVER (
    PARTITION BY event_time, value ORDER BY arrived_at, topic_partition, msg_offset
) = 1
