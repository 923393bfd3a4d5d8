"""Scalable per-key lookback aggregates (previous value, running max, running total).

A window partitioned by key sends all rows of a hot key to one task. To avoid that skew, rows are
range-partitioned by (key, order) into roughly equal ranges, so a hot key spans many. Windows run
within each range, and a one-row summary carries the preceding state across each range boundary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    dense_rank,
    greatest,
    lag,
    last,
    lead,
    max_by,
    struct,
    when,
    zeroifnull,
)

from chartpulse.operators.ranges import (
    RANGE_COLUMN,
    partition_by_range,
    one_range_per_task,
)
from chartpulse.session import shuffle_partitions
from chartpulse.sources.workspace import materialize


@dataclass(frozen=True)
class LookbackAggregate:
    """An aggregate of `value` over the rows preceding the current row.

    `over_frame` is the window function. `over_range` aggregates a whole range, given the value and
    the row's sort key. `merge` combines the result within a range with that of preceding ranges.
    """

    value: Column
    over_frame: Callable[[Column], Column]
    over_range: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous_max(value: Column) -> LookbackAggregate:
    """Build an aggregate for the maximum preceding value; null on a key's first row."""
    return LookbackAggregate(value, F.max, lambda col, _: F.max(col), greatest)


def total(value: Column) -> LookbackAggregate:
    """Build an aggregate for the sum of preceding values; 0 on a key's first row."""
    return LookbackAggregate(
        value,
        F.sum,
        lambda col, _: F.sum(col),
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def latest(value: Column) -> LookbackAggregate:
    """Build an aggregate for the last non-null preceding value."""
    return LookbackAggregate(
        value,
        lambda col: last(col, ignorenulls=True),
        lambda col, sort_key: max_by(col, when(col.isNotNull(), sort_key)),
        coalesce,
    )


@dataclass(frozen=True)
class Timeline:
    """Range-partitioned rows. Ties in `order` are ordered arbitrarily; `keys` may be empty."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    ranges: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        return cls.of_ranges(partition_by_range(df, [*keys, *order]), keys, order)

    @classmethod
    def of_ranges(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Build from range-partitioned rows, writing one file per range to pin the boundaries."""
        materialized_df = materialize(df)
        return cls(
            materialized_df,
            keys,
            order,
            ranges=max(1, len(materialized_df.inputFiles())),
        )

    def where(self, condition: Column) -> "Timeline":
        return replace(self, rows=self.rows.where(condition))

    def look_back(self, **aggregates: LookbackAggregate) -> "Timeline":
        """Add one lookback aggregate column per keyword argument."""
        partition_cols = [RANGE_COLUMN, *self.keys]
        window = _preceding_rows_frame(
            Window.partitionBy(*partition_cols).orderBy(*self.order)
        )
        local_df = one_range_per_task(self.rows, self.ranges).withColumns(
            {
                name: agg.over_frame(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        # Safe to broadcast: a boundary splits at most one key, so there are fewer rows than ranges.
        joined_df = local_df.join(
            broadcast(self._carried(aggregates)),
            struct(*partition_cols) == F.col("_stretch"),
            "left",
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col("_carried")[name])
            for name, agg in aggregates.items()
        }
        return replace(
            self, rows=joined_df.withColumns(merged_cols).drop("_stretch", "_carried")
        )

    def _carried(self, aggregates: dict[str, LookbackAggregate]) -> DataFrame:
        """Aggregate the preceding ranges for each key that crosses a range boundary."""
        sort_key = struct(*self.order)
        summaries_df = self.rows.groupBy(RANGE_COLUMN, *self.keys).agg(
            *[
                agg.over_range(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        window = _preceding_rows_frame(
            Window.partitionBy(*self.keys).orderBy(RANGE_COLUMN)
        )
        carry_cols = [
            agg.over_frame(F.col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            summaries_df.select(
                struct(RANGE_COLUMN, *self.keys).alias("_stretch"),
                struct(*carry_cols).alias("_carried"),
                count("*").over(window).alias("_ranges_before"),
            )
            .where(F.col("_ranges_before") > 0)
            .drop("_ranges_before")
        )


def collapse_runs(
    df: DataFrame, key: str, order: Sequence[str], value: str
) -> Timeline:
    """Collapse each key's runs of consecutive equal, non-null `value` to their endpoint rows.

    `order` must identify a row; duplicates count once. In the result, `rows` is the number of rows
    an endpoint represents, and `is_new` is 1 if it starts a run, else 0. Only the endpoints are
    materialized.
    """
    window = Window.partitionBy(RANGE_COLUMN, key).orderBy(*order)
    current, sort_key = F.col(value), struct(*order)
    is_interior = (lag(value).over(window) == current) & (
        lead(value).over(window) == current
    )
    endpoints_df = (
        partition_by_range(df, [key, *order])
        .transform(one_range_per_task, shuffle_partitions(df.sparkSession))
        .withColumns({"_rank": dense_rank().over(window), "_inside": is_interior})
        .where(~F.col("_inside").eqNullSafe(True))
        .withColumn("rows", F.col("_rank") - lag("_rank", default=0).over(window))
        .where(F.col("rows") > 0)
        .drop("_rank", "_inside")
    )
    timeline = Timeline.of_ranges(endpoints_df, [key], order).look_back(
        _value_before=latest(current), _position_before=latest(sort_key)
    )
    # Deduplicate across ranges, since a large group of duplicates can span a boundary.
    deduped_df = timeline.rows.where(~sort_key.eqNullSafe(F.col("_position_before")))
    is_new = (~current.eqNullSafe(F.col("_value_before"))).cast("int")
    flagged_df = deduped_df.withColumn("is_new", is_new).drop(
        "_value_before", "_position_before"
    )
    return replace(timeline, rows=flagged_df)


def number_runs(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """Return the rows from `collapse_runs` with a 1-based `run_no` within each key."""
    endpoints_df = (
        collapse_runs(df, key, order, value)
        .look_back(run_no=total(F.col("is_new")))
        .rows
    )
    return endpoints_df.withColumn("run_no", F.col("run_no") + F.col("is_new"))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
