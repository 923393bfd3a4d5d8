"""View growth rates before and after title edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, when

from chartpulse.functions.utc import HOUR, micros_between
from chartpulse.operators.timelines import number_runs
from chartpulse.plans.trends.growth import filter_snapshots_with_views
from chartpulse.schemas import HISTORY_ORDER
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize


def edit_effects(history: DataFrame, min_hours: float = 1) -> DataFrame:
    """Return each title edit with the views per hour under the old and new titles."""
    snapshots = filter_snapshots_with_views(history).select(
        "id", "title", *HISTORY_ORDER, "view_count"
    )
    snapshot = struct(*HISTORY_ORDER, "view_count")
    first, last = F.min(snapshot), F.max(snapshot)
    hours = micros_between(first["event_time"], last["event_time"]) / HOUR
    rate = when(
        hours >= min_hours, try_divide(last["view_count"] - first["view_count"], hours)
    )
    title_versions = materialize(
        number_runs(snapshots.dropna(subset=["title"]), "id", HISTORY_ORDER, "title")
        .groupBy("id", "run_no", "title")
        .agg(first["event_time"].alias("since"), rate.alias("rate"))
    )
    before_edit = title_versions.drop("since").toDF(
        "id", "edit_no", "old_title", "old_rate"
    )
    next_versions = title_versions.withColumn("run_no", col("run_no") - 1)
    after_edit = next_versions.toDF(
        "id", "edit_no", "new_title", "edited_at", "new_rate"
    )
    return before_edit.join(after_edit, ["id", "edit_no"]).select(
        "id", "edit_no", "edited_at", "old_title", "new_title", "old_rate", "new_rate"
    )


def title_edit_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each video's views per hour before and after every title edit.

    Returns one row per edit, numbered from 1 within each video. `edited_at` is the time of the
    first snapshot with the new title. Each rate is measured between the first and last snapshots
    with a view count under that title, and is null if they are less than an hour apart.
    """
    return edit_effects(read_history(spark, data_dir))
