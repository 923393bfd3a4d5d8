WITH scored AS (
    SELECT *, view_count::HUGEINT + 5 * like_count::HUGEINT + 10 * comment_count::HUGEINT AS score
    FROM ({{extract_and_publish}})
)
SELECT a.country AS region_code, count(DISTINCT a.poll_id) AS polls,
    count(*) FILTER (a.score > b.score) AS concordant, count(*) FILTER (a.score < b.score) AS discordant,
    count(*) FILTER (a.score = b.score) AS tied, (concordant - discordant) / count(*) AS agreement
FROM scored a JOIN scored b ON a.poll_id = b.poll_id AND a.chart_position < b.chart_position
GROUP BY a.country
