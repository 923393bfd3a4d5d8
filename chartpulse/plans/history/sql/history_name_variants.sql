WITH spellings AS (
    SELECT 'platform' AS column_name, platform AS spelling, count(*) AS row_count
    FROM historical_events GROUP BY ALL
    UNION ALL
    SELECT 'country', country, count(*) FROM historical_events GROUP BY ALL
)
SELECT column_name, spelling, row_count,
    first_value(spelling) OVER (
        PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY row_count DESC, spelling DESC
    ) AS usual_spelling
FROM spellings
QUALIFY spelling <> usual_spelling
