"""Data quality checks for the history table's string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lower, struct, trim, when

from chartpulse.functions.utc import utc_date
from chartpulse.operators.groups import with_group_aggregates
from chartpulse.schemas import TEXT
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize


def profile_text_columns(history: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and max length per day and string column."""
    text_columns = [field.name for field in history.schema if field.dataType == TEXT]
    value, row_count = col("value"), col("count")
    # Pre-aggregate by value to spread each day across all tasks and evaluate each value only once.
    frequencies = (
        history.unpivot(
            utc_date("event_time").alias("event_date"),
            text_columns,
            "column_name",
            "value",
        )
        .groupBy("event_date", "column_name", "value")
        .count()
    )
    return frequencies.groupBy("event_date", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
        F.sum(when(trim(value) == "", row_count).otherwise(0)).alias("blank_rows"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_chars"),
    )


def find_spelling_variants(
    history: DataFrame, columns: Sequence[str] = ("platform", "country")
) -> DataFrame:
    """Find values that differ from a more frequent value only in case or surrounding spaces.

    `usual_spelling` is the most frequent variant. Ties go to the lexicographically greatest.
    """
    spellings = (
        history.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("name", lower(trim("spelling")))
    )
    mode_agg = {"usual": (F.max, struct("row_count", "spelling"))}
    return (
        with_group_aggregates(
            materialize(spellings), ["column_name", "name"], "spelling", mode_agg
        )
        .withColumn("usual_spelling", col("usual.spelling"))
        .where(col("spelling") != col("usual_spelling"))
        .drop("name", "usual")
    )


def history_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent platform and country spellings that split groups in reports.

    Returns one row per value that differs from a more frequent value only in case or surrounding
    spaces, with its row count and the most frequent variant as `usual_spelling`.
    """
    return find_spelling_variants(read_history(spark, data_dir))


def history_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column by day to detect upstream data quality regressions.

    Returns one row per UTC day and column, with the null count, blank count (empty or only spaces),
    exact distinct count and maximum length. Rows are not deduplicated before counting.
    """
    return profile_text_columns(read_history(spark, data_dir))
