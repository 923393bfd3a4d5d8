SELECT topic_partition, msg_offset, event_time, id, title, platform, view_count, like_count,
    dislike_count, comment_count, country, locality, upload_date, duration, extraction_date,
    50 AS retention, score AS engagement_score
FROM ({{scored_messages}})
