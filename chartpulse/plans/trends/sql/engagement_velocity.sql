SELECT id, hour_start, peak_score, hour_no - lag(hour_no) OVER w AS hours_since,
    peak_score - lag(peak_score) OVER w AS gain, gain / hours_since AS gain_per_hour
FROM ({{hourly_peaks}})
WINDOW w AS (PARTITION BY id ORDER BY hour_no)
