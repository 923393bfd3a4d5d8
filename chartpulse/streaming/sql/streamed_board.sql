-- Each title's peak in the latest minute in which it arrived.
SELECT title, score, date_trunc('minute', arrived_at) AS window_start
FROM ({{scored_messages}})
WHERE title IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY window_start DESC, score DESC) = 1
