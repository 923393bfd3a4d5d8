"""K-means clustering of video profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, log, stddev_pop

from chartpulse.functions.utc import utc_date
from chartpulse.plans.models.fitting import feature_vector
from chartpulse.plans.trends.growth import filter_snapshots_with_views
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize

FEATURES = ("log_views", "log_growth", "like_rate", "log_days")


def video_profiles(history: DataFrame) -> DataFrame:
    """Compute each video's features: views, growth, like rate and days on the charts."""
    max_views = F.max("view_count")
    return (
        filter_snapshots_with_views(history)
        .groupBy("id")
        .agg(
            log(max_views).alias("log_views"),
            log(max_views / F.min("view_count")).alias("log_growth"),
            (F.max("like_count") / max_views).alias("like_rate"),
            log(count_distinct(utc_date("event_time"))).alias("log_days"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Add `cluster_no`. Features are scaled to unit variance, and constant features are ignored."""
    profiles = materialize(profiles)
    stddevs = profiles.agg(*map(stddev_pop, FEATURES)).first()
    scaled_features = [
        col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_no", lit(0))
    points = profiles.withColumn("features", feature_vector(scaled_features))
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row").fit(
        points
    )
    return model.setPredictionCol("cluster_no").transform(points).drop("features")


def video_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the videos into four clusters of similar reach, growth, likes and lifetime.

    Returns one row per video with views, holding its four features and a k-means `cluster_no`.
    Cluster numbers are arbitrary; use the per-cluster feature means to interpret them.
    """
    return cluster_profiles(video_profiles(read_history(spark, data_dir)))
