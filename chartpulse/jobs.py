"""Registry of built-in jobs. Each takes a SparkSession and the directory of input tables."""

from chartpulse import deployment
from chartpulse.plans.charts import agreement, careers, moves, partners, strength
from chartpulse.plans.dashboard import cards, explorer, refresh, reports
from chartpulse.plans.extractor import health, publish
from chartpulse.plans.history import (
    daily_rollup,
    database_copy,
    quality,
    retention,
    upkeep,
)
from chartpulse.plans.leaderboard import board, hindsight
from chartpulse.plans.models import hidden_likes, next_country, next_day, profiles
from chartpulse.plans.topic import content, delivery
from chartpulse.plans.trends import (
    audiences,
    cohorts,
    edits,
    families,
    growth,
    rankings,
    sketches,
    topics,
)
from chartpulse.plans.warehouse import (
    distortion,
    integrity,
    load,
    point_in_time,
    recovery,
    updates,
)
from chartpulse.streaming import (
    alerts,
    boards,
    catch_up,
    consumer,
    extractors,
    history,
    ingest,
    star_load,
    stays,
    windows,
)

_JOBS = (
    # Extractors
    publish.extract_and_publish,
    ingest.payload_file_ingest,
    health.extract_cycle_log,
    health.extractor_outages,
    health.extractor_poll_freshness,
    health.extractor_clock_skew,
    extractors.stream_extractor_status,
    # Topic
    content.message_quarantine,
    content.message_schema_drift,
    delivery.late_message_audit,
    delivery.topic_offset_gaps,
    delivery.topic_partition_load,
    delivery.topic_history_reconciliation,
    # Consumer
    history.stream_history_append,
    windows.stream_windowed_peak,
    boards.stream_leaderboard_upsert,
    consumer.stream_consumer_restart,
    consumer.stream_live_broker_consumer,
    deployment.polls_to_live_top_ten,
    deployment.topic_to_warehouse_report,
    deployment.polls_and_payloads_to_history,
    deployment.stored_state_takeover,
    catch_up.stream_backlog_catch_up,
    # Auxiliary streaming jobs
    windows.stream_event_time_late_drop,
    windows.stream_sliding_momentum,
    windows.stream_ingest_health,
    history.stream_message_dedup,
    stays.stream_chart_sessions,
    boards.stream_hourly_top_ten,
    boards.stream_leaderboard_expiry,
    alerts.stream_new_video_alerts,
    alerts.stream_view_milestones,
    star_load.stream_warehouse_load,
    # History
    upkeep.history_backfill_from_topic,
    upkeep.history_compaction,
    retention.history_retention,
    upkeep.upload_date_repair,
    daily_rollup.history_daily_rollup,
    database_copy.history_database_append,
    quality.history_quality_profile,
    quality.history_name_variants,
    # Warehouse
    load.warehouse_initial_load,
    load.warehouse_incremental_load,
    recovery.warehouse_load_recovery,
    load.dim_video_load,
    load.dim_date_load,
    load.dim_platform_load,
    updates.fact_latest_snapshot_merge,
    updates.dim_video_duration_backfill,
    updates.video_title_versions,
    point_in_time.warehouse_point_in_time_report,
    integrity.warehouse_duplicate_keys,
    integrity.warehouse_orphan_facts,
    integrity.warehouse_measure_audit,
    integrity.warehouse_constraint_repair,
    integrity.unmatched_history_rows,
    distortion.warehouse_fact_staleness,
    distortion.warehouse_split_videos,
    # Leaderboard
    board.leaderboard_top_ten,
    board.leaderboard_rebuild,
    hindsight.history_minute_peaks,
    hindsight.leaderboard_hourly_replay,
    hindsight.leaderboard_tenures,
    hindsight.title_collisions,
    # Dashboard
    refresh.dashboard_refresh,
    cards.top_of_day_week_month,
    reports.report_top_videos,
    reports.report_average_engagement,
    reports.report_videos_processed,
    reports.report_daily_engagement,
    reports.report_weekly_comparison,
    reports.engagement_rollup,
    explorer.explorer_filter_options,
    explorer.explorer_filtered_rows,
    explorer.explorer_request_summaries,
    # Trends
    growth.engagement_velocity,
    growth.virality_spikes,
    growth.view_growth_fit,
    growth.counter_regressions,
    rankings.top_videos_per_country_day,
    rankings.history_rescore_ranks,
    audiences.time_to_trend,
    audiences.engagement_by_duration,
    audiences.country_overlap_and_lead,
    families.video_title_families,
    edits.title_edit_effects,
    topics.rising_title_terms,
    cohorts.debut_cohort_retention,
    sketches.approx_distinct_videos,
    sketches.approx_score_quantiles,
    sketches.approx_frequent_videos,
    # Charts
    moves.chart_rank_moves,
    careers.chart_video_careers,
    partners.co_trending_videos,
    strength.chart_strength_rank,
    agreement.score_chart_agreement,
    agreement.score_weights_fit,
    # Models
    next_day.next_day_views_forecast,
    next_day.chart_survival_model,
    next_country.next_country_forecast,
    hidden_likes.hidden_likes_estimate,
    profiles.video_profile_clusters,
)

JOBS = {job.__name__: job for job in _JOBS}
