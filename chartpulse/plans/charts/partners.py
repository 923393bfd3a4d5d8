"""Co-trending videos: an exact top-k join on the Jaccard similarity of their poll sets.

A full self-join within each chart would be quadratic, so pairs that provably cannot reach the top k
are pruned:

* Videos on exactly the same charts are interchangeable, and only those with the smallest ids can
  win a tie, so the rest are excluded as candidate neighbours.
* Two videos in m <= n polls have a similarity of at most m / n (the size filter of Arasu, Ganti and
  Kaushik, VLDB 2006). A first pass over a few neighbours per listing gives a lower bound on each
  video's k-th best similarity; the exact pass then joins only the size bands that can reach it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from chartpulse.operators.joins import salted_join
from chartpulse.operators.ranking import top_n_per_group
from chartpulse.plans.charts.listings import build_chart_listings
from chartpulse.sources.tables import read_polls
from chartpulse.sources.workspace import materialize

# Charts with more videos than this are split across several tasks.
VIDEOS_PER_SLICE = 256


def _select_top_neighbours(
    cooccurrences_df: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Sum weighted co-occurrences and keep each video's top `k` neighbours by Jaccard index."""
    shared = col("shared_polls")
    pairs_df = (
        cooccurrences_df.where(col("id") != col("other_id"))
        .groupBy("id", "polls", "other_id", "other_polls")
        .agg(F.sum("weight").alias("shared_polls"))
        .where(shared >= min_shared)
        .withColumn("jaccard", shared / (col("polls") + col("other_polls") - shared))
    )
    return top_n_per_group(
        pairs_df, ["id"], [desc("jaccard"), shared.desc(), "other_id"], k
    )


def _size_band(poll_count: Column) -> Column:
    return floor(log2(greatest(poll_count, lit(1))))


def _compute_similarity_lower_bounds(
    listings_df: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return a lower bound on each video's k-th best similarity, if `k` neighbours are found."""
    window = (
        Window.partitionBy("chart", "slice").orderBy("polls", "id").rowsBetween(-k, k)
    )
    neighbours = collect_list(struct("id", "polls")).over(window)
    cooccurrences_df = listings_df.withColumn("others", neighbours).select(
        "id", "polls", "weight", inline("others").alias("other_id", "other_polls")
    )
    kth_best_df = _select_top_neighbours(cooccurrences_df, k, min_shared).where(
        col("place") == k
    )
    return kth_best_df.select("id", col("jaccard").alias("floor"))


def find_co_trending_videos(
    polls_df: DataFrame, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Find each video's `k` most similar videos among those sharing at least `min_shared` polls."""
    all_listings_df = materialize(build_chart_listings(polls_df, keep_order=False))
    chart_set_hash = array(*[bit_xor(xxhash64(lit(seed), "chart")) for seed in (0, 1)])
    videos_df = materialize(
        all_listings_df.groupBy("id")
        .agg(F.sum("weight").alias("polls"), chart_set_hash.alias("chart_set"))
        .where(col("polls") >= min_shared)
    )
    eligible_df = top_n_per_group(videos_df, ["chart_set"], ["id"], k + 1).select(
        "id", "place"
    )
    video_stats_df = videos_df.drop("chart_set").join(eligible_df, "id", "left")
    num_slices = ceil(col("length") / VIDEOS_PER_SLICE)
    listings_df = salted_join(
        all_listings_df, video_stats_df, ["id"], spread_by="chart", how="inner"
    )
    listings_df = materialize(
        listings_df.withColumn("slice", pmod(xxhash64("id"), num_slices))
    )

    bounds_df = materialize(
        _compute_similarity_lower_bounds(listings_df, k, min_shared)
    )
    lower_bound = zeroifnull("floor")
    # Widen the range by one poll on each side so rounding cannot prune a valid neighbour.
    min_polls = col("polls") * lower_bound - 1
    max_polls = try_divide("polls", lower_bound) + 1
    max_polls = least(max_polls, lit(videos_df.agg(F.max("polls")).first()[0] or 1))
    probe_df = salted_join(listings_df, bounds_df, ["id"], spread_by="chart").select(
        *["chart", "slice", "weight", "id", "polls", "floor"],
        explode(sequence(_size_band(min_polls), _size_band(max_polls))).alias("band"),
    )
    neighbours_df = listings_df.where(col("place").isNotNull()).select(
        "chart",
        explode(sequence(lit(0), num_slices - 1)).alias("slice"),
        _size_band(col("polls")).alias("band"),
        col("id").alias("other_id"),
        col("polls").alias("other_polls"),
    )
    upper_bound = least("polls", "other_polls") / greatest("polls", "other_polls")
    candidates_df = probe_df.join(neighbours_df, ["chart", "slice", "band"]).where(
        upper_bound >= lower_bound
    )
    return _select_top_neighbours(candidates_df, k, min_shared).select(
        "id", "place", "other_id", "shared_polls", "jaccard"
    )


def co_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most similar videos for each video, based on chart co-occurrence.

    Similarity is the Jaccard index of the two videos' poll sets, and a pair must share at least two
    polls. Returns one row per video and rank (`place`); ties are broken by more shared polls, then
    by the smaller id.
    """
    return find_co_trending_videos(read_polls(spark, data_dir))
