SELECT * FROM (
    SELECT id_fact, engagement_score, {{engagement_score}} AS expected_score,
        CASE
            WHEN engagement_score IS NULL OR expected_score IS NULL THEN 'missing_measure'
            WHEN least(view_count, like_count, comment_count) < 0 THEN 'negative_count'
            WHEN engagement_score <> expected_score THEN 'wrong_score'
        END AS problem
    FROM fact_engagement
)
WHERE problem IS NOT NULL
