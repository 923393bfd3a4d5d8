WITH documents AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM payload_lines
), checked AS (
    SELECT *, coalesce(doc ->> '$.statistics.viewCount', '0') AS views,
        coalesce(doc ->> '$.statistics.likeCount', '0') AS likes,
        coalesce(doc ->> '$.statistics.commentCount', '0') AS comments,
        CASE WHEN doc IS NULL THEN 'malformed'
            WHEN regexp_full_match(concat_ws(' ', views, likes, comments), '\d{1,18} \d{1,18} \d{1,18}')
            THEN 'ok' ELSE 'bad_count' END AS status
    FROM documents
), records AS (
    SELECT line_id, coalesce(doc ->> '$.id', '') AS id,
        coalesce(doc ->> '$.snippet.title', 'Video cabronsisimo') AS title,
        try_cast(views AS BIGINT) AS view_count, try_cast(likes AS BIGINT) AS like_count,
        try_cast(comments AS BIGINT) AS comment_count, region_code AS country,
        coalesce(substr(doc ->> '$.snippet.publishedAt', 1, 10), strftime(landed_at, '%Y-%m-%d'))
            AS upload_date,
        coalesce(doc ->> '$.contentDetails.duration', 'PT0S') AS duration
    FROM checked
    WHERE status = 'ok'
)
SELECT * FROM (SELECT line_id, status FROM checked) LEFT JOIN records USING (line_id)
