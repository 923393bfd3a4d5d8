-- The first place of each video in each answered poll.
SELECT poll_id, item.id AS id, min(chart_position) AS place
FROM ({{listed_items}})
WHERE item.id IS NOT NULL
GROUP BY ALL
