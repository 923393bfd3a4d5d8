SELECT 'live' AS panel, title AS label, score::DOUBLE AS amount FROM ({{leaderboard_top_ten}})
UNION ALL SELECT 'top_videos', title, total_engagement FROM ({{report_top_videos}})
UNION ALL SELECT 'average', NULL, avg(engagement_score) FROM fact_engagement
UNION ALL SELECT 'processed', NULL, count(*) FROM historical_events
UNION ALL SELECT 'daily', fecha::VARCHAR, total FROM ({{report_daily_engagement}}) WHERE total IS NOT NULL
