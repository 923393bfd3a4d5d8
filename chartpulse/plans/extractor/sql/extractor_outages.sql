WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY extractor_id ORDER BY fetched_at, poll_id) AS n
    FROM chart_polls
), successes AS (
    SELECT poll_id, extractor_id, fetched_at, n, lag(n) OVER w AS previous_n,
        lag(fetched_at) OVER w AS last_success_at
    FROM numbered
    WHERE http_status = 200 AND len(items) > 0
    WINDOW w AS (PARTITION BY extractor_id ORDER BY n)
)
SELECT poll_id, extractor_id, last_success_at, fetched_at AS recovered_at,
    n - previous_n - 1 AS failed_polls,
    (SELECT count(*) FROM numbered f
     WHERE f.extractor_id = s.extractor_id AND f.n BETWEEN s.previous_n AND s.n
        AND f.http_status = 403) AS quota_polls
FROM successes s
WHERE epoch_us(fetched_at) - epoch_us(last_success_at) >= 120000000
