SELECT id, arrived_at AS first_seen, title, country, view_count
FROM ({{scored_messages}}) ANTI JOIN dim_video ON youtube_id = id
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, topic_partition, msg_offset) = 1
