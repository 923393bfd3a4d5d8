SELECT id, count(*) AS points, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
    pow(corr(y, x), 2) AS r_squared
FROM (
    SELECT id, ln(1 + hour_no - min(hour_no) OVER (PARTITION BY id)) AS x, ln(views) AS y
    FROM ({{hourly_peaks}})
)
GROUP BY id
HAVING points >= 3 AND min(y) < max(y)
