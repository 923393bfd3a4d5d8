SELECT event_time::DATE AS event_date, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_chars
FROM historical_events UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (id, title, platform, country, locality, upload_date, extraction_date)
)
GROUP BY ALL
