WITH places AS ({{first_places}}), steps AS (
    SELECT poll_id, lag(poll_id) OVER (PARTITION BY extractor_id ORDER BY fetched_at, poll_id) AS previous_id
    FROM chart_polls
    WHERE http_status = 200 AND len(items) > 0
    QUALIFY previous_id IS NOT NULL
)
SELECT poll_id, id, chart_position, previous_position,
    CASE WHEN previous_position IS NULL THEN 'entered' WHEN chart_position IS NULL THEN 'left'
        WHEN chart_position < previous_position THEN 'up' ELSE 'down' END AS movement
FROM (SELECT poll_id, id, place AS chart_position FROM steps JOIN places USING (poll_id))
FULL JOIN (
    SELECT s.poll_id, id, place AS previous_position FROM steps s JOIN places p ON p.poll_id = s.previous_id
) USING (poll_id, id)
WHERE chart_position IS DISTINCT FROM previous_position
