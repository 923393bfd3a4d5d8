-- Each snapshot of the history once, with its score, its day and its strict upload date.
SELECT DISTINCT *, {{engagement_score}} AS score, event_time::DATE AS event_date,
    {{strict_upload_date}} AS fecha
FROM historical_events
