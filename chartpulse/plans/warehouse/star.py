"""The star schema: one fact per video, upload date and platform, and a dimension for each."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartpulse.schemas import TABLE_SCHEMAS
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Dimension:
    table: str
    id_column: str
    natural_key: str


VIDEO = Dimension("dim_video", "id_video", "youtube_id")
DATE = Dimension("dim_fecha", "id_fecha", "fecha")
PLATFORM = Dimension("dim_plataforma", "id_plataforma", "nombre")
DIMENSIONS = (VIDEO, DATE, PLATFORM)

FACT_TABLE = "fact_engagement"
FOREIGN_KEYS = tuple(dimension.id_column for dimension in DIMENSIONS)
NATURAL_KEYS = tuple(dimension.natural_key for dimension in DIMENSIONS)
COUNTERS = ("view_count", "like_count", "comment_count")
MEASURES = (*COUNTERS, "engagement_score")
STAR_TABLES = (*[dimension.table for dimension in DIMENSIONS], FACT_TABLE)
MAX_IDS_KEY = "highest_ids"

Star = Mapping[str, DataFrame]


def init_star(
    catalog: Catalog, source_dir: str | None = None, tables: Iterable[str] = STAR_TABLES
) -> Catalog:
    """Create missing catalog tables, either empty or as working copies of those in `source_dir`."""
    with catalog.publish() as draft:
        for name in tables:
            if name not in draft.tables:
                draft.notes.pop(MAX_IDS_KEY, None)
            draft.create(
                name,
                TABLE_SCHEMAS[name],
                base=source_dir and table_path(source_dir, name),
            )
    return catalog


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    return {name: read_table(spark, data_dir, name) for name in STAR_TABLES}


def read_published_star(catalog: Catalog) -> Star:
    """Read all four tables from one release so they stay consistent during a concurrent load."""
    release = catalog.current()
    return {name: release.read(name) for name in STAR_TABLES}


def join_dimensions(facts: DataFrame, star: Star) -> DataFrame:
    """Inner join facts to all three dimensions.

    No join hints are used: Spark broadcasts a dimension if its measured size is small enough, and
    otherwise splits skewed partitions.
    """
    for dimension in DIMENSIONS:
        facts = facts.join(star[dimension.table], dimension.id_column)
    return facts
