WITH fields AS (
    SELECT m.event_time, e.key AS field_name,
        CASE WHEN e.type = 'VARCHAR' THEN 'string'
            WHEN e.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(e.type)
            WHEN e.type <> 'DOUBLE' AND try_cast(e.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'integer'
            ELSE 'number' END AS json_type
    FROM ({{message_documents}}) m, json_each(m.doc) e
    QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset, e.key ORDER BY e.id DESC) = 1
), declared AS (
    SELECT unnest(['view_count', 'like_count', 'dislike_count', 'comment_count', 'duration'])
        AS field_name, 'integer' AS declared_type
    UNION ALL
    SELECT unnest(['id', 'title', 'platform', 'country', 'locality', 'upload_date', 'extraction_date']),
        'string'
)
SELECT field_name, json_type, count(*) AS messages,
    min(event_time) AS first_seen, max(event_time) AS last_seen,
    CASE WHEN declared_type IS NULL THEN 'unknown_field'
        WHEN json_type IN (declared_type, 'null') THEN 'ok' ELSE 'type_clash' END AS verdict
FROM fields LEFT JOIN declared USING (field_name)
GROUP BY ALL
