WITH charts AS (
    SELECT region_code, extractor_id, fetched_at, poll_id, to_json(items)::VARCHAR AS content,
        list_transform(items, lambda item: item.id) AS ids
    FROM chart_polls
    WHERE http_status = 200 AND len(items) > 0
), compared AS (
    SELECT region_code, ids IS DISTINCT FROM lag(ids) OVER earlier AS new_order,
        content <> lag(content) OVER earlier AS new_content
    FROM charts
    WINDOW earlier AS (PARTITION BY extractor_id ORDER BY fetched_at, poll_id)
)
SELECT region_code, count(*) AS polls, count(*) FILTER (new_order) AS reordered,
    count(*) FILTER (new_content AND NOT new_order) AS updated,
    count(*) FILTER (NOT new_content) AS unchanged
FROM compared
WHERE new_content IS NOT NULL
GROUP BY ALL
