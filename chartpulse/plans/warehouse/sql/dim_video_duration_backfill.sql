WITH reported AS (
    SELECT item.id AS youtube_id, {{duration_seconds}} AS seconds
    FROM (SELECT *, item.contentDetails.duration AS duration_text FROM ({{listed_items}}))
    WHERE seconds IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY youtube_id ORDER BY fetched_at DESC, poll_id DESC, chart_position DESC
    ) = 1
)
SELECT id_video, coalesce(v.duration, seconds) AS duration,
    v.duration IS NULL AND seconds IS NOT NULL AS was_filled
FROM dim_video v LEFT JOIN reported USING (youtube_id)
