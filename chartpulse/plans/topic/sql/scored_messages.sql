-- Each message once, decoded and scored.
WITH fields AS (
    SELECT *,
        doc ->> 'id' AS id, doc ->> 'title' AS title, doc ->> 'platform' AS platform,
        doc ->> 'country' AS country, doc ->> 'locality' AS locality,
        doc ->> 'upload_date' AS upload_date, doc ->> 'extraction_date' AS extraction_date,
        doc ->> 'duration' AS duration_text,
        list_transform(
            json_extract(doc, ['view_count', 'like_count', 'dislike_count', 'comment_count', 'duration']),
            lambda sent: try_cast(regexp_extract(sent::VARCHAR, '^-?\d+$') AS BIGINT)
        ) AS integers
    FROM ({{message_documents}})
), counted AS (
    SELECT *,
        coalesce(integers[1], 0) AS view_count, coalesce(integers[2], 0) AS like_count,
        coalesce(integers[3], 0) AS dislike_count, coalesce(integers[4], 0) AS comment_count,
        coalesce(integers[5], {{duration_seconds}}) AS duration
    FROM fields
)
SELECT *, {{engagement_score}} AS score, {{strict_upload_date}} AS fecha FROM counted
