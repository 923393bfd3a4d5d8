SELECT row_number() OVER (ORDER BY score DESC, title DESC)::INTEGER AS place, *
FROM (
    SELECT title, last(score ORDER BY date_trunc('minute', extraction_date::TIMESTAMP), score) AS score
    FROM (SELECT *, {{engagement_score}} AS score FROM ({{extract_and_publish}}))
    WHERE score IS NOT NULL
    GROUP BY title
)
QUALIFY place <= 10
