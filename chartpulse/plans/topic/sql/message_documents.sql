-- Each message once, with its value as JSON if that is one UTF-8 object.
SELECT * EXCLUDE (text),
    CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
FROM (SELECT DISTINCT *, try(decode(value)) AS text FROM topic_messages)
