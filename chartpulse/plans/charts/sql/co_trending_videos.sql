WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS polls FROM ({{first_places}})
), pairs AS (
    SELECT a.id, b.id AS other_id, count(*) AS shared_polls,
        count(*) / (a.polls + b.polls - count(*)) AS jaccard
    FROM listed a JOIN listed b ON a.poll_id = b.poll_id AND a.id <> b.id
    GROUP BY a.id, b.id, a.polls, b.polls
    HAVING count(*) >= 2
)
SELECT id,
    row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, shared_polls DESC, other_id)::INTEGER AS place,
    other_id, shared_polls, jaccard
FROM pairs
QUALIFY place <= 5
