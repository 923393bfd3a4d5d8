SELECT topic_partition, msg_offset,
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN coalesce(id, '') = '' THEN 'missing_id'
        WHEN (doc ->> 'view_count') IS NOT NULL AND coalesce(integers[1], -1) < 0
            OR (doc ->> 'like_count') IS NOT NULL AND coalesce(integers[2], -1) < 0
            OR (doc ->> 'dislike_count') IS NOT NULL AND coalesce(integers[3], -1) < 0
            OR (doc ->> 'comment_count') IS NOT NULL AND coalesce(integers[4], -1) < 0
            THEN 'bad_count'
        WHEN upload_date IS NOT NULL AND fecha IS NULL THEN 'bad_date' END AS reason,
    octet_length(value) AS value_bytes
FROM ({{scored_messages}})
WHERE reason IS NOT NULL
