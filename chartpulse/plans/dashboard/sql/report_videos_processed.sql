SELECT count(*) AS videos_procesados, count(DISTINCT snapshot_id) AS distinct_snapshots,
    count(DISTINCT id) AS distinct_videos
FROM historical_events
