"""PageRank across all regional charts, with an edge from each video to every video above it."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, try_divide, when, zeroifnull

from chartpulse.operators.joins import SALT_COLUMN, find_hot_keys, with_salt
from chartpulse.plans.charts.listings import build_chart_listings
from chartpulse.session import shuffle_partitions
from chartpulse.sources.tables import read_polls
from chartpulse.sources.workspace import Store, cached, materialize, scratch


def _store(ranks_df: DataFrame, store: Store) -> tuple[DataFrame, int, float]:
    """Materialize one iteration and return it with the video count and dangling-node rank mass."""
    observation = Observation()
    dangling_mass = F.sum(when(col("links") == 0, col("strength")))
    metrics = [count("*").alias("videos"), zeroifnull(dangling_mass).alias("stranded")]
    return (
        store(ranks_df.observe(observation, *metrics)),
        observation.get["videos"],
        observation.get["stranded"],
    )


def compute_chart_pagerank(
    polls_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each video's poll count and PageRank (`strength`), normalised to sum to 1.

    Edges are never materialized. A video's incoming rank from a chart is the sum of the per-edge
    contributions of all videos below it: a bottom-up running sum, linear in the chart's length.

    Listings are partitioned by video, with hot keys salted, and cached. Each iteration's join
    reuses that partitioning, so the listings are shuffled only once, by chart.
    """
    weight = col("weight")
    degree_aggs = [
        F.sum(weight).alias("polls"),
        F.sum(weight * col("above")).alias("links"),
    ]
    bottom_up_window = Window.partitionBy("chart").orderBy(desc("above"))
    contrib_sum = F.sum("per_link").over(
        bottom_up_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with scratch(polls_df.sparkSession) as store:
        listings_df = store(
            build_chart_listings(polls_df, keep_order=True).drop("length")
        )
        hot_keys_df = store(find_hot_keys(listings_df, ["id"]))
        num_partitions = shuffle_partitions(polls_df.sparkSession)
        salted_df = with_salt(listings_df, hot_keys_df, ["id"], "chart").repartition(
            num_partitions, "id", SALT_COLUMN
        )
        with cached(salted_df.sortWithinPartitions("id", SALT_COLUMN)) as listings_df:
            # Ranks average 1 while iterating, so initialisation does not need the video count.
            initial_df = listings_df.groupBy("id").agg(
                *degree_aggs, lit(1.0).alias("strength")
            )
            ranks_df, num_videos, dangling_mass = _store(initial_df, store)
            for _ in range(iterations if num_videos else 0):
                contribs_df = ranks_df.select(
                    "id", try_divide("strength", "links").alias("per_link")
                )
                incoming_rank = zeroifnull(F.sum(weight * col("from_below")))
                new_rank = (
                    1 - damping + damping * (dangling_mass / num_videos + incoming_rank)
                )
                new_ranks_df = (
                    listings_df.join(
                        with_salt(contribs_df, hot_keys_df, ["id"]),
                        ["id", SALT_COLUMN],
                        "left",
                    )
                    .withColumn("from_below", contrib_sum)
                    .groupBy("id")
                    .agg(*degree_aggs, new_rank.alias("strength"))
                )
                ranks_df, _, dangling_mass = _store(new_ranks_df, store)
        normalised_rank = (col("strength") / num_videos).alias("strength")
        return materialize(ranks_df.select("id", "polls", normalised_rank))


def chart_strength_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank videos across all regions using PageRank over chart positions.

    In every poll, a video contributes rank to each video above it, so outranking a strong video is
    worth more than outranking a weak one. Returns one row per video, with its poll count and its
    PageRank (`strength`) after 20 iterations, normalised to sum to 1.
    """
    return compute_chart_pagerank(read_polls(spark, data_dir))
