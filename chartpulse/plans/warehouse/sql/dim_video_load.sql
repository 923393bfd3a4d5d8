-- Without the surrogate id, whose values are free.
SELECT * FROM ({{first_video_sightings}}) ANTI JOIN dim_video USING (youtube_id)
