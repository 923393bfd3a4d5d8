"""Engagement score calculation."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_add, try_multiply


@dataclass(frozen=True)
class ScoreWeights:
    """Weight of each metric. Charts don't report retention, so a constant value is assumed."""

    views: int = 1
    retention: int = 2
    likes: int = 5
    comments: int = 10
    dislikes: int = 0
    assumed_retention: int = 50


DEFAULT_WEIGHTS = ScoreWeights()


def engagement_score(weights: ScoreWeights = DEFAULT_WEIGHTS) -> Column:
    """Compute the weighted sum of the count columns, plus a constant retention term.

    Returns null on 64-bit overflow, so that one message with extreme counts can't fail a stream.
    """
    column_weights = {
        "view_count": weights.views,
        "like_count": weights.likes,
        "comment_count": weights.comments,
        "dislike_count": weights.dislikes,
    }
    terms = [
        try_multiply(name, lit(weight))
        for name, weight in column_weights.items()
        if weight
    ]
    retention_term = lit(weights.retention * weights.assumed_retention).cast("bigint")
    return reduce(try_add, [*terms, retention_term])
