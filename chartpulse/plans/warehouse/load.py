"""Load snapshots into the star schema. Loads are insert-only and idempotent."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, month, struct, year

from chartpulse.functions.dates import is_invalid_date, strict_date
from chartpulse.functions.scoring import engagement_score
from chartpulse.operators.joins import bloom_semi_join
from chartpulse.operators.keys import max_id, null_safe_anti_join, with_surrogate_keys
from chartpulse.operators.picks import first_per_key
from chartpulse.plans.warehouse.star import (
    COUNTERS,
    DATE,
    DIMENSIONS,
    FACT_TABLE,
    FOREIGN_KEYS,
    MAX_IDS_KEY,
    MEASURES,
    NATURAL_KEYS,
    PLATFORM,
    STAR_TABLES,
    VIDEO,
    Dimension,
    init_star,
    read_published_star,
    join_dimensions,
)
from chartpulse.schemas import HISTORY_ORDER
from chartpulse.session import run_concurrently
from chartpulse.sources.catalog import Catalog, Draft, Release
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import scratch

DATE_QUARANTINE = "invalid_upload_dates"


class InvalidUploadDate(ValueError):
    """Raised in strict mode when an upload date is not a valid yyyy-MM-dd date."""


def _to_staging_rows(events: DataFrame, order: Sequence[str]) -> DataFrame:
    """Map events to star schema columns. The `video` and `counters` structs sort by `order`."""
    return events.select(
        col("id").alias("youtube_id"),
        strict_date(col("upload_date")).alias("fecha"),
        col("platform").alias("nombre"),
        struct(*order, "title", "country", "duration").alias("video"),
        struct(*order, *COUNTERS).alias("counters"),
    )


def aggregate_events(
    events: DataFrame, order: Sequence[str], counters: Callable[[str], Column] = F.min
) -> DataFrame:
    """Aggregate events to the fact table's grain in a single pass.

    Returns one row per video, date and platform, including null keys, with the earliest attributes
    and either the earliest (`F.min`) or latest (`F.max`) counters.
    """
    grouped = _to_staging_rows(events, order).groupBy(*NATURAL_KEYS)
    return grouped.agg(
        F.min("video").alias("video"), counters("counters").alias("counters")
    )


def _compute_max_ids(tables: Iterable[DataFrame]) -> dict[str, int]:
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    id_columns = [
        name for name in (*FOREIGN_KEYS, "id_fact") if name in combined.columns
    ]
    return (
        combined.agg(*[max_id(name).alias(name) for name in id_columns])
        .first()
        .asDict()
    )


def get_max_ids(release: Release) -> Mapping[str, int]:
    """Return the maximum value of each id column, across primary and foreign keys.

    Foreign keys are included so that a new dimension row cannot accidentally match an orphan fact.
    Only the first load scans the tables; every load caches the values in the release's `notes`.
    """
    tables = (release.read(name) for name in STAR_TABLES if name in release.tables)
    return release.notes.get(MAX_IDS_KEY) or _compute_max_ids(tables)


def record_max_ids(
    draft: Draft, taken: Mapping[str, int], inserted: Iterable[DataFrame]
) -> None:
    """Record the maximum ids for the next load. Must be called after inserting rows with new ids."""
    new_max_ids = _compute_max_ids(inserted)
    draft.notes[MAX_IDS_KEY] = {
        name: max(taken[name], new_max_ids.get(name, 0)) for name in taken
    }


def _read_pruned_dimension(
    release: Release, dimension: Dimension, sightings: DataFrame
) -> DataFrame:
    """Read a dimension, using a Bloom filter to prune most videos absent from `sightings`."""
    dim_df = release.read(dimension.table)
    return (
        bloom_semi_join(dim_df, sightings, VIDEO.natural_key)
        if dimension == VIDEO
        else dim_df
    )


def _build_dimension_rows(dimension: Dimension, sightings: DataFrame) -> DataFrame:
    """Build one dimension row per non-null natural key, without a surrogate key."""
    non_null = sightings.where(col(dimension.natural_key).isNotNull())
    if dimension == VIDEO:
        earliest = first_per_key(
            non_null.select("youtube_id", "video"), ["youtube_id"], ["video"]
        )
        return earliest.select("youtube_id", "video.*")
    distinct_keys = non_null.select(dimension.natural_key).distinct()
    if dimension == DATE:
        date_parts = {"dia": day("fecha"), "mes": month("fecha"), "anio": year("fecha")}
        return distinct_keys.withColumns(date_parts)
    return distinct_keys


def add_members(
    draft: Draft, dimension: Dimension, sightings: DataFrame, taken: Mapping[str, int]
) -> DataFrame:
    """Insert dimension rows for new natural keys and return the inserted rows."""
    existing = _read_pruned_dimension(draft, dimension, sightings)
    id_column = dimension.id_column
    new_rows = null_safe_anti_join(
        _build_dimension_rows(dimension, sightings), existing, [dimension.natural_key]
    )
    return draft.append(
        dimension.table,
        with_surrogate_keys(new_rows, id_column, above=taken[id_column]),
    )


def insert_all_dimension_rows(
    draft: Draft, sightings: DataFrame, taken: Mapping[str, int]
) -> list[DataFrame]:
    actions = [
        partial(add_members, draft, dimension, sightings, taken)
        for dimension in DIMENSIONS
    ]
    return run_concurrently(draft.spark, actions)


def resolve_facts(release: Release, sightings: DataFrame) -> DataFrame:
    """Build facts without ids from aggregated snapshots. Duplicate keys resolve to the lowest id."""
    facts = sightings.select(*NATURAL_KEYS, *[f"counters.{name}" for name in COUNTERS])
    for dimension in DIMENSIONS:
        key_lookup = (
            _read_pruned_dimension(release, dimension, sightings)
            .groupBy(dimension.natural_key)
            .agg(F.min(dimension.id_column).alias(dimension.id_column))
        )
        facts = facts.join(key_lookup, dimension.natural_key)
    return facts.withColumn("engagement_score", engagement_score())


def find_new_facts(release: Release, sightings: DataFrame) -> DataFrame:
    """Return facts not yet loaded. Stored facts are pruned to incoming videos before the shuffle."""
    videos = _read_pruned_dimension(release, VIDEO, sightings)
    existing_facts = bloom_semi_join(release.read(FACT_TABLE), videos, VIDEO.id_column)
    return null_safe_anti_join(
        resolve_facts(release, sightings), existing_facts, FOREIGN_KEYS
    )


def _require_valid_dates(events: DataFrame) -> None:
    invalid = events.select("upload_date").where(is_invalid_date(col("upload_date")))
    if example := invalid.first():
        raise InvalidUploadDate(
            f"{example.upload_date!r} is not a date written yyyy-MM-dd"
        )


def _quarantine_invalid_dates(
    draft: Draft, events: DataFrame, order: Sequence[str]
) -> None:
    rejected = events.where(is_invalid_date(col("upload_date"))).distinct()
    draft.create(DATE_QUARANTINE, rejected.schema)
    existing = draft.read(DATE_QUARANTINE)
    draft.append(
        DATE_QUARANTINE, null_safe_anti_join(rejected, existing, order, probe=True)
    )


def load_star(
    catalog: Catalog,
    events: DataFrame,
    order: Sequence[str] = HISTORY_ORDER,
    strict: bool = False,
    after_dimensions: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Atomically insert new rows from `events` into all four tables and return the inserted facts.

    Deduplication keeps the first event by `order`, which must uniquely identify an event. Events
    with an invalid upload date are quarantined and produce no fact; with `strict`, the load fails.
    """
    if strict:
        _require_valid_dates(events)
    with catalog.publish() as draft, scratch(catalog.spark) as store:
        sightings, max_ids, _ = run_concurrently(
            catalog.spark,
            [
                lambda: store(aggregate_events(events, order)),
                lambda: get_max_ids(draft),
                lambda: _quarantine_invalid_dates(draft, events, order),
            ],
        )
        new_dim_rows = insert_all_dimension_rows(draft, sightings, max_ids)
        after_dimensions()
        new_facts = with_surrogate_keys(
            find_new_facts(draft, sightings), "id_fact", above=max_ids["id_fact"]
        )
        inserted = draft.append(FACT_TABLE, new_facts)
        record_max_ids(draft, max_ids, [*new_dim_rows, inserted])
        for name in (*STAR_TABLES, DATE_QUARANTINE):
            draft.merge_small_parts(name)
    return inserted


def load_dimension(
    catalog: Catalog, dimension: Dimension, history: DataFrame, strict: bool = False
) -> DataFrame:
    """Load a single dimension and return the inserted rows, with the natural key column first."""
    if strict:
        _require_valid_dates(history)
    with catalog.publish() as draft:
        max_ids = get_max_ids(draft)
        inserted = add_members(
            draft, dimension, _to_staging_rows(history, HISTORY_ORDER), max_ids
        )
        record_max_ids(draft, max_ids, [inserted])
    key = dimension.natural_key
    return inserted.select(key, *[name for name in inserted.columns if name != key])


def _load_stored_dimension(
    catalog: Catalog, data_dir: str, dimension: Dimension, strict: bool = False
) -> DataFrame:
    target = init_star(catalog, data_dir, tables=[dimension.table])
    return load_dimension(
        target, dimension, read_history(catalog.spark, data_dir), strict
    )


def dim_video_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new video ids from the history into the video dimension only.

    Returns one row per inserted video, with a new `id_video` and the title, country and duration
    from its earliest snapshot, even if null. Existing videos are never updated.
    """
    return _load_stored_dimension(Catalog(spark, output), data_dir, VIDEO)


def dim_date_load(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load new upload dates from the history into the date dimension only.

    Returns one row per inserted date, with a new `id_fecha` and its day, month and year. Values
    that are not valid yyyy-MM-dd dates are skipped; with `strict`, they fail the job before
    anything is written.
    """
    return _load_stored_dimension(Catalog(spark, output), data_dir, DATE, strict)


def dim_platform_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new platform names from the history into the platform dimension only.

    Returns one row per inserted name, with a new `id_plataforma`. Names are not normalized, so each
    spelling variant becomes a separate platform; use `history_name_variants` to find them.
    """
    return _load_stored_dimension(Catalog(spark, output), data_dir, PLATFORM)


def warehouse_initial_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the star schema and load the full history into it.

    Each video, platform and valid upload date gets a dimension row, and each observed combination
    gets a fact. Attributes and counts come from the earliest snapshot. Rows with an invalid date
    are quarantined, and all tables are published atomically. Returns one row per fact, joined with
    its dimensions.
    """
    catalog = init_star(Catalog(spark, output))
    load_star(catalog, read_history(spark, data_dir))
    star = read_published_star(catalog)
    attributes = ["title", "country", "duration", "dia", "mes", "anio"]
    enriched = join_dimensions(star[FACT_TABLE], star)
    return enriched.select(*NATURAL_KEYS, "id_fact", *attributes, *MEASURES)


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new rows from the history into the stored star schema.

    The load is insert-only and idempotent. New rows get ids above the current maximum, and a
    duplicate natural key resolves to its lowest id. Rows with an invalid date are quarantined, and
    all tables are published atomically. Returns one row per inserted fact, with the counts from its
    earliest snapshot.
    """
    catalog = init_star(Catalog(spark, output), data_dir)
    inserted = load_star(catalog, read_history(spark, data_dir))
    enriched = join_dimensions(inserted, read_published_star(catalog))
    return enriched.select(*NATURAL_KEYS, "id_fact", "title", *MEASURES)
