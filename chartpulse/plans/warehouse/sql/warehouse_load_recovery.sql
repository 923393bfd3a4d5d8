SELECT table_name, stored AS rows_before, stored AS rows_after_failure,
    stored + added AS rows_after_load, stored + added AS rows_after_rerun
FROM (VALUES
    ('dim_video', (SELECT count(*) FROM dim_video), (SELECT count(*) FROM ({{dim_video_load}}))),
    ('dim_fecha', (SELECT count(*) FROM dim_fecha), (SELECT count(*) FROM ({{dim_date_load}}))),
    ('dim_plataforma', (SELECT count(*) FROM dim_plataforma),
        (SELECT count(*) FROM ({{dim_platform_load}}))),
    ('fact_engagement', (SELECT count(*) FROM fact_engagement),
        (SELECT count(*) FROM ({{warehouse_incremental_load}})))
) AS sizes(table_name, stored, added)
