"""Updates outside the insert-only load: counter upserts, duration backfills and title versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from chartpulse.functions.durations import duration_seconds, is_duration
from chartpulse.operators.joins import salted_join
from chartpulse.operators.keys import null_safe_anti_join, with_surrogate_keys
from chartpulse.operators.timelines import number_runs
from chartpulse.plans.extractor.items import explode_chart_items
from chartpulse.plans.warehouse.load import (
    insert_all_dimension_rows,
    aggregate_events,
    get_max_ids,
    record_max_ids,
    resolve_facts,
)
from chartpulse.plans.warehouse.star import (
    FACT_TABLE,
    FOREIGN_KEYS,
    MEASURES,
    NATURAL_KEYS,
    VIDEO,
    init_star,
)
from chartpulse.schemas import HISTORY_ORDER, POLL_ORDER
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.tables import read_history, read_polls
from chartpulse.sources.workspace import materialize, scratch


def merge_latest_facts(catalog: Catalog, history: DataFrame) -> DataFrame:
    """Upsert the latest counters for each key and return the updated and inserted facts.

    `stored_id` and `old_score` hold an updated fact's id and previous score; both are null for inserts.
    """
    with catalog.publish() as draft, scratch(catalog.spark) as store:
        snapshots = store(aggregate_events(history, HISTORY_ORDER, counters=F.max))
        max_ids = get_max_ids(draft)
        new_dim_rows = insert_all_dimension_rows(draft, snapshots, max_ids)
        incoming = materialize(resolve_facts(draft, snapshots))
        existing = draft.read(FACT_TABLE)
        updates = incoming.select(
            *FOREIGN_KEYS, struct(*NATURAL_KEYS, *MEASURES).alias("new")
        )
        joined = materialize(salted_join(existing, updates, FOREIGN_KEYS, "id_fact"))
        new = col("new")
        merged = {
            name: when(new.isNull(), col(name)).otherwise(new[name])
            for name in MEASURES
        }
        new_facts = null_safe_anti_join(incoming, existing, FOREIGN_KEYS)
        draft.replace(FACT_TABLE, joined.withColumns(merged).select(*existing.columns))
        inserted = draft.append(
            FACT_TABLE,
            with_surrogate_keys(new_facts, "id_fact", above=max_ids["id_fact"]),
        )
        record_max_ids(draft, max_ids, [*new_dim_rows, inserted])
    updated = joined.where(new.isNotNull()).select(
        "new.*",
        col("id_fact").alias("stored_id"),
        col("engagement_score").alias("old_score"),
    )
    changes = updated.unionByName(new_facts, allowMissingColumns=True)
    return changes.select(*NATURAL_KEYS, "stored_id", "old_score", *MEASURES)


def backfill_durations(catalog: Catalog, polls: DataFrame) -> DataFrame:
    """Backfill null durations from each video's latest chart item with a valid duration.

    Returns every video's duration and whether this run filled it.
    """
    raw_duration = col("item.contentDetails.duration")
    sort_key = struct(*POLL_ORDER, "chart_position")
    latest_durations = (
        explode_chart_items(polls)
        .where(col("item.id").isNotNull() & is_duration(raw_duration))
        .groupBy(col("item.id").alias("youtube_id"))
        .agg(max_by(raw_duration, sort_key).alias("text"))
        .select("youtube_id", duration_seconds(col("text")).alias("reported"))
    )
    with catalog.publish() as draft:
        videos = draft.read(VIDEO.table)
        backfilled = salted_join(
            videos, materialize(latest_durations), ["youtube_id"], "id_video"
        ).withColumns(
            {
                "was_filled": col("duration").isNull() & col("reported").isNotNull(),
                "duration": coalesce("duration", "reported"),
            }
        )
        draft.replace(VIDEO.table, backfilled.select(*videos.columns))
    return backfilled.select("id_video", "duration", "was_filled")


def build_title_versions(history: DataFrame) -> DataFrame:
    """Group a video's consecutive same-title snapshots into numbered versions with validity periods."""
    snapshots = history.select("id", "title", *HISTORY_ORDER).dropna(
        subset=["id", "title"]
    )
    versions = materialize(
        number_runs(snapshots, "id", HISTORY_ORDER, "title")
        .groupBy("id", col("run_no").alias("version_no"), "title")
        .agg(F.min("event_time").alias("valid_from"), F.sum("rows").alias("snapshots"))
    )
    end_times = versions.select(
        "id",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["id", "version_no"], "left").select(
        "id", "version_no", "title", "valid_from", "valid_to", "snapshots"
    )


def fact_latest_snapshot_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert facts with the counts from their latest snapshot, unlike the insert-only load.

    Existing facts keep their id and are updated even if counts decrease. New facts are inserted,
    along with any missing dimension rows. Returns one row per upserted fact. `stored_id` and
    `old_score` hold an updated fact's id and previous score; both are null for inserts.
    """
    catalog = init_star(Catalog(spark, output), data_dir)
    return merge_latest_facts(catalog, read_history(spark, data_dir))


def dim_video_duration_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing durations in the video dimension from the raw chart responses.

    Null durations are set to the latest valid duration in the video's chart items, in seconds.
    Existing durations are preserved. Returns one row per stored video, with `was_filled` marking
    those updated by this run.
    """
    catalog = init_star(Catalog(spark, output), data_dir, tables=[VIDEO.table])
    return backfill_durations(
        catalog, read_polls(spark, data_dir, ["id", "contentDetails"])
    )


def video_title_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 title dimension, since the video dimension keeps only the first title.

    Returns one row per run of consecutive snapshots with the same title, numbered from 1 per video.
    Reverting to an earlier title starts a new version. Each version is valid from its first
    snapshot until the next version starts; `valid_to` is null for the current version.
    """
    versions = build_title_versions(read_history(spark, data_dir))
    return Catalog(spark, output).replace("dim_video_title", versions)
