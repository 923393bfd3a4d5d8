"""Check and repair star schema integrity constraints, which file storage does not enforce."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    isnull,
    least,
    lit,
    struct,
    when,
)

from chartpulse.functions.dates import is_invalid_date
from chartpulse.functions.scoring import engagement_score
from chartpulse.operators.groups import with_group_aggregates
from chartpulse.operators.joins import salted_join
from chartpulse.plans.warehouse.star import (
    COUNTERS,
    DIMENSIONS,
    FACT_TABLE,
    FOREIGN_KEYS,
    VIDEO,
    Dimension,
    Star,
    read_stored_star,
)
from chartpulse.session import run_concurrently
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.tables import read_history, read_table
from chartpulse.sources.workspace import materialize

FACT_QUARANTINE = "removed_facts"


def _with_canonical_id(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Add `kept_id`, the minimum id per key, and `copies`, the row count for duplicated keys.

    As with a UNIQUE constraint, keys containing a null are never considered duplicates.
    """
    aggregates = {"kept_id": (F.min, id_column), "copies": (F.sum, lit(1))}
    annotated = with_group_aggregates(
        df, keys, id_column, aggregates, having=col("copies") > 1
    )
    return annotated.withColumn("kept_id", coalesce("kept_id", id_column))


def find_duplicate_keys(star: Star) -> DataFrame:
    """Return rows that duplicate the natural key of a row with a lower id."""

    def find_duplicates(table: str, id_column: str, keys: Sequence[str]) -> DataFrame:
        annotated = _with_canonical_id(star[table], keys, id_column)
        return annotated.where(col(id_column) != col("kept_id")).select(
            lit(table).alias("table_name"),
            col(id_column).alias("row_id"),
            "kept_id",
            "copies",
        )

    duplicates = [
        find_duplicates(dim.table, dim.id_column, [dim.natural_key])
        for dim in DIMENSIONS
    ]
    return reduce(
        DataFrame.union,
        [*duplicates, find_duplicates(FACT_TABLE, "id_fact", FOREIGN_KEYS)],
    )


def _join_dimension(
    facts: DataFrame, dimension: Dimension, dim_df: DataFrame, how: str
) -> DataFrame:
    """Join facts to a dimension. Only the video dimension grows too large to broadcast."""
    if dimension == VIDEO:
        return salted_join(facts, dim_df, [dimension.id_column], "id_fact", how)
    return facts.join(dim_df, dimension.id_column, how)


def find_orphan_facts(star: Star) -> DataFrame:
    """Return one row per fact and foreign key that is null or has no matching dimension row."""

    def find_violations(dimension: Dimension) -> DataFrame:
        column = dimension.id_column
        facts = star[FACT_TABLE].select("id_fact", column)
        dim_df = star[dimension.table].select(column)
        return _join_dimension(facts, dimension, dim_df, "left_anti").select(
            "id_fact",
            lit(column).alias("column_name"),
            when(isnull(column), "null_key").otherwise("orphan").alias("problem"),
            col(column).alias("missing_id"),
        )

    return reduce(DataFrame.union, map(find_violations, DIMENSIONS))


def find_invalid_measures(facts: DataFrame) -> DataFrame:
    """Return facts with a missing or negative measure, or a score inconsistent with their counts."""
    stored = col("engagement_score")
    expected = col("expected_score")
    problem = (
        when(stored.isNull() | expected.isNull(), "missing_measure")
        .when(least(*COUNTERS) < 0, "negative_count")
        .when(stored != expected, "wrong_score")
    )
    return (
        facts.withColumn("expected_score", engagement_score())
        .select("id_fact", stored, expected, problem.alias("problem"))
        .dropna(subset=["problem"])
    )


def repair_star(star: Star, target: Catalog) -> DataFrame:
    """Publish a star schema that satisfies all constraints and return each fact's outcome.

    Dimensions are deduplicated by natural key, keeping the lowest id, and foreign keys are remapped.
    Facts that are orphaned or duplicated after remapping go to a quarantine table.
    """
    annotated_dims = [
        _with_canonical_id(star[d.table], [d.natural_key], d.id_column)
        for d in DIMENSIONS
    ]
    annotated_dims = run_concurrently(
        target.spark, [partial(materialize, df) for df in annotated_dims]
    )

    outputs = {}
    facts = star[FACT_TABLE].withColumn("stored_keys", struct(*FOREIGN_KEYS))
    for dimension, dim_df in zip(DIMENSIONS, annotated_dims):
        column = dimension.id_column
        deduplicated = dim_df.where(col(column) == col("kept_id"))
        outputs[dimension.table] = deduplicated.select(*star[dimension.table].columns)
        joined = _join_dimension(
            facts, dimension, dim_df.select(column, "kept_id"), "left"
        )
        facts = joined.drop(column).withColumnRenamed("kept_id", column)

    outcome = (
        when(exists(array(*FOREIGN_KEYS), isnull), "rejected")
        .when(col("id_fact") != col("kept_id"), "duplicate")
        .when(struct(*FOREIGN_KEYS) != col("stored_keys"), "repointed")
        .otherwise("kept")
    )
    annotated_facts = _with_canonical_id(facts, FOREIGN_KEYS, "id_fact")
    classified = materialize(annotated_facts.withColumn("outcome", outcome))
    is_valid = col("outcome").isin("kept", "repointed")
    outputs[FACT_TABLE] = classified.where(is_valid).select(*star[FACT_TABLE].columns)
    outputs[FACT_QUARANTINE] = classified.where(~is_valid).drop("copies")
    target.replace_all(outputs)
    return classified.select("id_fact", *FOREIGN_KEYS, "outcome")


def find_unmatched_rows(history: DataFrame) -> DataFrame:
    """Return snapshots that cannot be loaded as facts, with all their validation failures."""
    upload_date = col("upload_date")
    problem = when(upload_date.isNull(), "missing").when(
        is_invalid_date(upload_date), "invalid"
    )
    flagged = history.select(
        "snapshot_id",
        col("id").isNull().alias("no_id"),
        col("platform").isNull().alias("no_platform"),
        problem.alias("date_problem"),
    )
    is_invalid = col("no_id") | col("no_platform") | col("date_problem").isNotNull()
    return (
        flagged.where(is_invalid)
        .groupBy(*flagged.columns)
        .agg(count("*").alias("copies"))
    )


def warehouse_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find star schema rows that would violate a UNIQUE constraint on the natural keys.

    The row with the lowest id per key is canonical. Returns one row per duplicate, with its table,
    the canonical `kept_id`, and the number of rows sharing the key. Keys containing a null are
    never considered duplicates.
    """
    return find_duplicate_keys(read_stored_star(spark, data_dir))


def warehouse_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that inner joins drop because a foreign key has no matching dimension row.

    Returns one row per fact and invalid foreign key. `problem` is 'null_key' if the key is null,
    and 'orphan' if it references a `missing_id` that is not in the dimension.
    """
    return find_orphan_facts(read_stored_star(spark, data_dir))


def warehouse_measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored fact measures, which have no constraints but are summed by every report.

    Returns one row per invalid fact, with its stored score and the score recomputed from its
    counts. `problem` is 'missing_measure', 'negative_count' or 'wrong_score'.
    """
    return find_invalid_measures(read_table(spark, data_dir, FACT_TABLE))


def warehouse_constraint_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the stored star schema with unique keys and referential integrity.

    Dimensions are deduplicated by natural key, keeping the lowest id. Returns one row per stored
    fact, with its remapped foreign keys. `outcome` is 'kept' or 'repointed' for facts in the
    repaired table, and 'rejected' (unresolved foreign key) or 'duplicate' for quarantined facts.
    """
    return repair_star(read_stored_star(spark, data_dir), Catalog(spark, output))


def unmatched_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshots that cannot be loaded as facts because their key is incomplete.

    Returns one row per such snapshot, with `no_id` and `no_platform` flags, any `date_problem`
    ('missing' or 'invalid'), and the number of stored copies.
    """
    return find_unmatched_rows(read_history(spark, data_dir))
