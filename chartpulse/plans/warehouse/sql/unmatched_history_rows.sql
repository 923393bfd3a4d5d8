SELECT snapshot_id, id IS NULL AS no_id, platform IS NULL AS no_platform,
    CASE WHEN upload_date IS NULL THEN 'missing' WHEN fecha IS NULL THEN 'invalid' END AS date_problem,
    count(*) AS copies
FROM (SELECT *, {{strict_upload_date}} AS fecha FROM historical_events)
WHERE id IS NULL OR platform IS NULL OR fecha IS NULL
GROUP BY ALL
