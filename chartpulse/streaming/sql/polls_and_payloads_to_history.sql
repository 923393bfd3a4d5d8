WITH resources AS (
    SELECT fetched_at AS event_time, sent.* RENAME (duration AS duration_text)
    FROM ({{extract_and_publish}}) AS sent JOIN chart_polls USING (poll_id)
    UNION ALL BY NAME
    SELECT landed_at AS event_time, sent.* RENAME (duration AS duration_text)
    FROM ({{payload_file_ingest}}) AS sent JOIN payload_lines USING (line_id)
    WHERE status = 'ok'
)
SELECT event_time, id, title, 'youtube' AS platform, view_count, like_count, comment_count, country,
    upload_date, {{duration_seconds}} AS duration, {{engagement_score}} AS engagement_score
FROM resources
