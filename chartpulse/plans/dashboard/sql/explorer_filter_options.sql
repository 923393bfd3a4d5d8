SELECT platform, count(*) AS row_count,
    min(min(fecha)) OVER () AS min_date, max(max(fecha)) OVER () AS max_date
FROM ({{dated_history}})
GROUP BY platform
