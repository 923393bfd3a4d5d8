SELECT DISTINCT snapshot_id, fecha,
    CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN fecha IS NULL THEN 'invalid'
        WHEN text LIKE '%,%' THEN 'named' WHEN text LIKE '%-%' THEN 'iso'
        WHEN text LIKE '__/%' THEN 'month_first' WHEN text LIKE '%/%' THEN 'slashed'
        ELSE 'compact' END AS date_form
FROM (
    SELECT snapshot_id, trim(upload_date, ' ') AS text, {{lenient_upload_date}} AS fecha
    FROM historical_events
)
