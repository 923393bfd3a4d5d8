-- Without the surrogate id, whose values are free.
SELECT youtube_id, fecha, nombre, title, country, duration,
    day(fecha)::INTEGER AS dia, month(fecha)::INTEGER AS mes, year(fecha)::INTEGER AS anio,
    view_count, like_count, comment_count, engagement_score
FROM ({{first_facts}}) JOIN ({{first_video_sightings}}) USING (youtube_id)
