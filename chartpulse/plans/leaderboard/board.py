"""The persisted leaderboard: top-N queries, upserts and rebuilds from the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, when

from chartpulse.functions.scoring import engagement_score
from chartpulse.operators.ranking import top_n_rows
from chartpulse.plans.leaderboard.peaks import latest_peak, window_start
from chartpulse.schemas import TIMESTAMP, LONG, TEXT, nullable_struct
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.keyed_tables import CopyOnWriteTable
from chartpulse.sources.tables import read_history, read_table
from chartpulse.sources.workspace import materialize

TOP_SIZE = 10


def leaderboard_sort_order() -> list[Column]:
    """Return the sort order: score descending, with ties broken by title descending."""
    return [desc("score"), desc("title")]


def get_top_entries(board: DataFrame, top_n: int = TOP_SIZE) -> DataFrame:
    return top_n_rows(board.select("title", "score"), leaderboard_sort_order(), top_n)


class Leaderboard:
    """Stores each title's peak score from its latest one-minute window.

    A later window overwrites an entry even with a lower score, and entries never expire. Entries
    are compared by window and then score, so updates are idempotent and order-independent. With
    `all_time`, the score is compared first, so each title keeps its all-time peak.
    """

    def __init__(self, catalog: Catalog, all_time: bool = False):
        order_by = ["score", "window_start"] if all_time else ["window_start", "score"]
        self._table = CopyOnWriteTable(catalog, "leaderboard", ["title"], order_by)

    def create(self, seed_path: str | None = None) -> None:
        """Create the table if it doesn't exist, optionally seeded from a Parquet leaderboard."""
        self._table.create(
            nullable_struct(title=TEXT, score=LONG, window_start=TIMESTAMP), seed_path
        )

    def update(self, scored_events: DataFrame, clock: str) -> None:
        entries = scored_events.select("title", "engagement_score", window_start(clock))
        self._table.upsert(entries.toDF("title", "score", "window_start").dropna())

    def read(self) -> DataFrame:
        return self._table.read()


def rebuild_board(
    history: DataFrame, saved_board: DataFrame, catalog: Catalog
) -> DataFrame:
    """Write a leaderboard rebuilt from the history and return its comparison with the saved one."""
    score = engagement_score()
    rebuilt_score = col("rebuilt_score")
    saved_score = col("saved_score")
    rebuilt_entries = (
        history.where(col("title").isNotNull())
        .groupBy("title")
        .agg(
            latest_peak("event_time", score)["score"].alias("rebuilt_score"),
            F.max(score).alias("all_time_peak"),
        )
    )
    status = (
        when(rebuilt_score.isNull(), "board_only")
        .when(saved_score.isNull(), "missing")
        .when(saved_score == rebuilt_score, "current")
        .otherwise("stale")
    )
    saved_entries = saved_board.select("title", col("score").alias("saved_score"))
    comparison = materialize(rebuilt_entries.join(saved_entries, "title", "full"))
    new_board = comparison.select(
        "title", coalesce(rebuilt_score, saved_score).alias("score")
    )
    catalog.replace("board_entries", new_board)
    return comparison.withColumn("status", status)


def leaderboard_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles from the saved leaderboard, for the dashboard's live view.

    `place` is the 1-based rank by score. Ties, including those at the cutoff, are broken by title
    in descending byte order.
    """
    return get_top_entries(read_table(spark, data_dir, "board_entries"))


def leaderboard_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute the leaderboard from the history and reconcile it with the saved one.

    Returns one row per title in either source, with its rebuilt score, all-time peak and saved
    score. `status` is 'current', 'stale', 'missing' (from the saved board) or 'board_only'. Also
    writes the new leaderboard, preserving entries that are absent from the history.
    """
    saved_board = read_table(spark, data_dir, "board_entries")
    return rebuild_board(
        read_history(spark, data_dir), saved_board, Catalog(spark, output)
    )
