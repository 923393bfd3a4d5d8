-- Without the surrogate id, whose values are free.
WITH titles AS (
    SELECT youtube_id, first(title ORDER BY id_video NULLS LAST) AS title
    FROM (FROM dim_video UNION ALL BY NAME FROM ({{first_video_sightings}}))
    GROUP BY ALL
)
SELECT youtube_id, fecha, nombre, title, view_count, like_count, comment_count, engagement_score
FROM ({{first_facts}})
JOIN titles USING (youtube_id)
ANTI JOIN ({{reachable_facts}}) USING (youtube_id, fecha, nombre)
