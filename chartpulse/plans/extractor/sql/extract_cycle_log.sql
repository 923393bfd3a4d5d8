WITH counted AS (
    SELECT p.poll_id, p.http_status,
        count(i.chart_position)::INTEGER AS item_count,
        count(*) FILTER (i.is_bad)::INTEGER AS bad_items,
        min(i.chart_position) FILTER (i.is_bad) AS first_bad
    FROM chart_polls p LEFT JOIN ({{listed_items}}) i USING (poll_id)
    GROUP BY ALL
)
SELECT poll_id,
    CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status = 403 THEN 'quota'
        WHEN http_status <> 200 THEN 'error' WHEN item_count = 0 THEN 'empty'
        WHEN bad_items > 0 THEN 'partial' ELSE 'ok' END AS outcome,
    item_count, bad_items,
    coalesce(first_bad - 1, item_count) AS before_first_bad,
    greatest(50 - item_count, 0) AS short_by
FROM counted
