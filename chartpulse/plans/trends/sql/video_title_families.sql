WITH RECURSIVE titles AS (
    SELECT id, title, max(score) AS peak FROM ({{scored_snapshots}}) WHERE id <> '' GROUP BY ALL
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM titles a JOIN titles b USING (title) WHERE title <> ''
), reached AS (
    SELECT id, id AS member FROM titles
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.member
)
SELECT id, family_id, count(*) OVER w AS family_size, (sum(peak) OVER w)::BIGINT AS family_score
FROM (SELECT id, min(member) AS family_id FROM reached GROUP BY id)
JOIN (SELECT id, max(peak) AS peak FROM titles GROUP BY id) USING (id)
WINDOW w AS (PARTITION BY family_id)
