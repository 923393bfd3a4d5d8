"""Keyed catalog tables with either upsert or insert-if-absent semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    every,
    isnull,
    lit,
    pmod,
    some,
    timestamp_micros,
    unix_micros,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from chartpulse.functions.utc import utc_date
from chartpulse.operators.keys import max_id, get_distinct_new_rows, with_surrogate_keys
from chartpulse.operators.picks import last_per_key
from chartpulse.operators.ranking import with_global_row_number
from chartpulse.schemas import DATE, INT, LONG
from chartpulse.sources.catalog import Catalog, Draft, Release
from chartpulse.sources.workspace import cached, scratch

# Each insert gets its own range of sequence IDs, which avoids scanning for the current maximum.
SEQUENCE_IDS_PER_INSERT = 10**11

NUM_BUCKETS_SETTING = "spark.chartpulse.boardDivisions"
DEFAULT_NUM_BUCKETS = 8

_DATE_COLUMN = "utc_date"
_BUCKET_COLUMN = "division"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that keeps the most recently written row for each key.

    An upsert writes only the incoming rows, so its cost doesn't grow with the table. Superseded
    rows are filtered out on read and dropped during compaction.
    """

    catalog: Catalog
    name: str
    keys: Sequence[str]

    def create(self, schema: StructType) -> None:
        with self.catalog.publish() as draft:
            draft.create(
                self.name, StructType([*schema, StructField("written_in", LONG)])
            )

    def upsert(self, df: DataFrame) -> None:
        """Upsert the rows of `df`, whose keys must be unique."""
        with self.catalog.publish() as draft:
            draft.append(
                self.name, df.withColumn("written_in", lit(draft.number).cast(LONG))
            )
            draft.merge_small_parts(self.name, self._winners)

    def read(self) -> DataFrame:
        release = self.catalog.current()
        df = release.read(self.name)
        table = release.tables[self.name]
        # Keys are unique within a part, so a single-part table needs no deduplication.
        return (df if len(table.parts) <= 1 else self._winners(df)).drop("written_in")

    def _winners(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, ["written_in"])


@dataclass(frozen=True)
class CopyOnWriteTable:
    """A read-optimized table that keeps the last row by `order` for each key.

    The table is bucketed by key hash. An upsert rewrites the affected buckets, so no superseded
    rows remain and a read is a plain scan.
    """

    catalog: Catalog
    name: str
    keys: Sequence[str]
    order: Sequence[str]

    def create(self, schema: StructType, base: str | None = None) -> None:
        """Create the table if missing, with a fixed bucket count. Keys in `base` must be unique."""
        num_buckets = int(
            self.catalog.spark.conf.get(NUM_BUCKETS_SETTING, str(DEFAULT_NUM_BUCKETS))
        )
        with self.catalog.publish() as draft:
            draft.notes.setdefault(f"{self.name}.divisions", num_buckets)
            draft.create(
                self.name,
                StructType([*schema]).add(_BUCKET_COLUMN, INT),
                base,
                _BUCKET_COLUMN,
            )

    def upsert(self, df: DataFrame) -> None:
        with self.catalog.publish() as draft:
            table = draft.tables[self.name]
            num_buckets = draft.notes[f"{self.name}.divisions"]
            bucket = pmod(xxhash64(*self.keys), num_buckets).cast(INT)

            def merge_rows(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
                combined_df = new_df.unionByName(existing_df.drop(_BUCKET_COLUMN))
                latest_df = last_per_key(combined_df, self.keys, self.order)
                return latest_df.withColumn(_BUCKET_COLUMN, bucket).hint(
                    "rebalance", _BUCKET_COLUMN
                )

            if not table.parts:
                draft.replace(
                    self.name, merge_rows(df, draft.read(self.name)), _BUCKET_COLUMN
                )
                return
            with cached(last_per_key(df, self.keys, self.order)) as updates_df:
                (affected_buckets,) = updates_df.agg(
                    collect_set(bucket.cast("string"))
                ).first()
                draft.replace_divisions(
                    self.name,
                    merge_rows(updates_df, draft.read(self.name, affected_buckets)),
                )

    def read(self) -> DataFrame:
        return self.catalog.read(self.name).drop(_BUCKET_COLUMN)


@dataclass(frozen=True)
class InsertOnceTable:
    """A table that skips rows whose key already exists, making inserts idempotent.

    Rows are deduplicated against the table itself, so no streaming state has to hold the keys.
    Set `clock` to a timestamp column if all rows with the same key share its value: the table is
    then partitioned by day, and an insert scans only the time range of its rows. `serial` names a
    sequence ID column to add, which increases, with gaps, in insertion order. The order within
    one insert is arbitrary unless `serial_order` is set, which costs a sort.
    """

    catalog: Catalog
    name: str
    keys: Sequence[str]
    clock: str | None = None
    serial: str | None = None
    serial_order: Sequence[str] = ()

    def create(self, schema: StructType, base: str | None = None) -> None:
        """Create the table, empty or from the Parquet files at `base`; missing columns are null."""
        fields = [StructField(self.serial, LONG), *schema] if self.serial else [*schema]
        if self.clock:
            fields.append(StructField(_DATE_COLUMN, DATE))
        with self.catalog.publish() as draft:
            if self.name in draft.tables:
                return
            draft.create(
                self.name, StructType(fields), base, self.clock and _DATE_COLUMN
            )
            if base and self.serial:
                agg_exprs = max_id(self.serial), every(self._is_keyless())
                max_base_id, all_keys_null = (
                    draft.read(self.name).agg(*agg_exprs).first()
                )
                draft.notes[f"{self.name}.serials_above"] = max_base_id
                draft.notes[f"{self.name}.keyless_base"] = all_keys_null

    def insert(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        span: Row | None = None,
    ) -> None:
        """Insert new rows after applying `transform` to them. Rows sharing a key must be identical.

        Pass a precomputed `span` to avoid an extra pass over `df`.
        """
        with cached(df), self.catalog.publish() as draft, scratch(
            self.catalog.spark
        ) as store:
            new_df = transform(
                get_distinct_new_rows(
                    df, self._rivals(draft, df, span), self.keys, store
                )
            )
            if self.serial:
                new_df = self._numbered(draft, new_df)
            if self.clock:
                new_df = new_df.withColumn(_DATE_COLUMN, utc_date(self.clock))
            draft.append(self.name, new_df)
            draft.merge_small_parts(self.name)

    def read(self) -> DataFrame:
        return self.catalog.read(self.name).drop(_DATE_COLUMN)

    def read_around(self, span: Row) -> DataFrame:
        """Read the rows whose `clock` timestamp falls within `span`."""
        return self._read_span(self.catalog.current().read, span)

    def span(self, df: DataFrame) -> Row:
        """Return the dates and time range of `clock` in `df`, and whether any key is all null."""
        micros = unix_micros(self.clock)
        return df.agg(
            collect_set(utc_date(self.clock).cast("string")).alias("days"),
            zeroifnull(F.min(micros)).alias("earliest"),
            zeroifnull(F.max(micros)).alias("latest"),
            some(self._is_keyless()).alias("has_keyless"),
        ).first()

    def serial_mark(self) -> int:
        """Return a `serial` high-water mark: no existing row exceeds it, and all later rows will."""
        return self._block_start(self.catalog.current()) + SEQUENCE_IDS_PER_INSERT

    def _block_start(self, release: Release) -> int:
        max_base_id = release.notes.get(f"{self.name}.serials_above", 0)
        return max_base_id + release.number * SEQUENCE_IDS_PER_INSERT

    def _is_keyless(self) -> Column:
        return reduce(and_, map(isnull, self.keys))

    def _numbered(self, draft: Draft, df: DataFrame) -> DataFrame:
        offset = self._block_start(draft)
        if not self.serial_order:
            return with_surrogate_keys(df, self.serial, offset)
        return with_global_row_number(df, self.serial_order).withColumn(
            self.serial, col("place") + offset
        )

    def _rivals(self, draft: Draft, df: DataFrame, span: Row | None) -> DataFrame:
        """Return the existing rows that could share a key with a row in `df`."""
        if not self.clock:
            return draft.read(self.name)
        span = span or self.span(df)
        metadata_key = f"{self.name}.latest"
        high_water_mark = draft.notes.get(metadata_key, -inf)
        if span.days:
            draft.notes[metadata_key] = max(high_water_mark, span.latest)
        # Base files with only null keys can match only an incoming row whose key is also null.
        skip_base = (
            draft.notes.get(f"{self.name}.keyless_base") and not span.has_keyless
        )
        read_fn = draft.read_written if skip_base else draft.read
        # An in-order stream delivers only newer rows, so earlier inserts don't need to be read.
        if not span.days or span.earliest > high_water_mark:
            return read_fn(self.name, divisions=())
        return self._read_span(read_fn, span)

    def _read_span(self, read_fn: Callable[..., DataFrame], span: Row) -> DataFrame:
        bounds = [
            timestamp_micros(lit(micros)) for micros in (span.earliest, span.latest)
        ]
        pruned_df = read_fn(self.name, divisions=set(span.days))
        return pruned_df.where(col(self.clock).between(*bounds)).drop(_DATE_COLUMN)
