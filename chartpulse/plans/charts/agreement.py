"""Rank correlation between the engagement score and the platform's chart order."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    lit,
    posexplode,
    shiftright,
    struct,
    transform,
    zeroifnull,
)

from chartpulse.functions.once import evaluate_once
from chartpulse.functions.scoring import DEFAULT_WEIGHTS, ScoreWeights
from chartpulse.operators.concordance import count_descending_pairs
from chartpulse.plans.extractor.items import (
    STATISTICS,
    filter_successful_polls,
    is_bad_item,
    parse_item_counts,
)
from chartpulse.sources.tables import read_polls
from chartpulse.sources.workspace import materialize

# Coarse grid search weights, and the multipliers used to refine the best candidate.
LIKE_WEIGHTS = (0, 1, 5, 20, 50, 100, 300, 1000)
COMMENT_WEIGHTS = (0, 10, 30, 100, 300, 1000, 3000)
REFINEMENT_FACTORS = (0.6, 0.8, 1, 1.25, 1.6)


def _extract_chart_counts(polls_df: DataFrame) -> DataFrame:
    """Return the pair count and an array per statistic for polls with at least two valid items."""
    valid_items = F.filter("items", lambda item: ~is_bad_item(item))
    parsed_counts = transform(
        valid_items,
        lambda item: struct(
            *[c.alias(name) for name, c in parse_item_counts(item).items()]
        ),
    )
    num_items = array_size("counts").cast("bigint")
    return (
        filter_successful_polls(polls_df)
        .select("region_code", evaluate_once(parsed_counts).alias("counts"))
        .where(num_items >= 2)
        .select(
            "region_code",
            shiftright(num_items * (num_items - 1), 1).alias("pairs"),
            *[f"counts.{name}" for name in STATISTICS],
        )
    )


def compute_chart_agreement(
    polls_df: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute pair concordance and Kendall's tau between score and chart order, per region."""
    coefficients = (weights.views, weights.likes, weights.comments)
    negated = tuple(-weight for weight in coefficients)
    pairs = F.sum("pairs")
    concordant = F.sum(col("n")[0])
    discordant = F.sum(col("n")[1])
    return (
        _extract_chart_counts(polls_df)
        .withColumn(
            "n", count_descending_pairs(list(STATISTICS), [coefficients, negated])
        )
        .groupBy("region_code")
        .agg(
            count("*").alias("polls"),
            concordant.alias("concordant"),
            discordant.alias("discordant"),
            (pairs - concordant - discordant).alias("tied"),
            ((concordant - discordant) / pairs).alias("agreement"),
        )
    )


def _count_concordant_pairs(
    charts_df: DataFrame, candidates: Sequence[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    """Count concordant pairs for all candidate (like, comment) weights in a single pass."""
    counts = count_descending_pairs(
        list(STATISTICS), [(1, *candidate) for candidate in candidates]
    )
    totals_df = charts_df.select(posexplode(counts)).groupBy("pos").sum("col")
    totals_by_index = dict(totals_df.take(len(candidates)))
    return {
        candidate: totals_by_index.get(index, 0)
        for index, candidate in enumerate(candidates)
    }


def fit_weights(polls_df: DataFrame) -> DataFrame:
    """Search for the like and comment weights that maximise the number of concordant pairs.

    The objective is a step function with no gradient, so this uses a grid search: a coarse pass,
    then a finer one around the best candidate. Integer weights keep the score an integer.
    """
    charts_df = materialize(_extract_chart_counts(polls_df).hint("rebalance"))
    baseline = (DEFAULT_WEIGHTS.likes, DEFAULT_WEIGHTS.comments)
    results = _count_concordant_pairs(
        charts_df, [baseline, *product(LIKE_WEIGHTS, COMMENT_WEIGHTS)]
    )
    coarse_best = max(results, key=results.get)
    fine_grid = [
        {round(weight * factor) for factor in REFINEMENT_FACTORS}
        for weight in coarse_best
    ]
    results |= _count_concordant_pairs(charts_df, sorted(product(*fine_grid)))
    best_weights = max(results, key=results.get)
    return charts_df.agg(
        zeroifnull(F.sum("pairs")).alias("pairs"),
        lit(results[baseline]).cast("bigint").alias("base_concordant"),
        lit(float(best_weights[0])).alias("like_weight"),
        lit(float(best_weights[1])).alias("comment_weight"),
        lit(results[best_weights]).cast("bigint").alias("fitted_concordant"),
    )


def score_chart_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the engagement score reproduces the platform's chart order.

    Returns one row per region. A pair of valid items in a poll is `concordant` if the higher-ranked
    item scores higher, `discordant` if it scores lower, and otherwise `tied`. `agreement` is
    Kendall's tau: 1 for the same order and -1 for the reverse.
    """
    return compute_chart_agreement(read_polls(spark, data_dir, ["statistics"]))


def score_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the like and comment weights that best reproduce the chart order.

    Returns one row: the number of item pairs within polls, the concordant count under the default
    weights, and the best weights found with their concordant count, which is never lower.
    """
    return fit_weights(read_polls(spark, data_dir, ["statistics"]))
