SELECT id, hour_start, rate, median(rate) OVER recent AS baseline
FROM (
    SELECT *, (views - lag(views) OVER w) / (hour_no - lag(hour_no) OVER w) AS rate
    FROM ({{hourly_peaks}})
    WINDOW w AS (PARTITION BY id ORDER BY hour_no)
)
WINDOW recent AS (PARTITION BY id ORDER BY hour_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(rate) OVER recent >= 3 AND baseline > 0 AND rate > 3 * baseline AND rate >= 1000
