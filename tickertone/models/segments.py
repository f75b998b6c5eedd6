"""Cluster tickers into segments by post volume and sentiment."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.scores import mean_score
from tickertone.operators.rollup import current_posts
from tickertone.session import materialize_and_measure

FEATURES = ("buzz", "tone", "discord")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12
_MAX_FIT_ATTEMPTS = 5


def build_ticker_profiles(scored: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute each ticker's log post count (``buzz``), mean sentiment (``tone``) and sentiment stddev (``discord``)."""
    profiles = (
        current_posts(scored, ["compound"])
        .groupBy("ticker")
        .agg(
            F.count("*").alias("posts"),
            mean_score("compound").alias("tone"),
            F.stddev_pop("compound").alias("discord"),
        )
    )
    return profiles.filter(F.col("posts") >= min_posts).select(
        "ticker", F.ln("posts").alias("buzz"), "tone", "discord"
    )


def assign_segments(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add ``segment`` using k-means on the standardized features. Too few distinct profiles yield fewer segments."""
    materialized, stddevs = materialize_and_measure(
        profiles, **{name: F.stddev_pop(name) for name in FEATURES}
    )
    scaled = [
        F.col(name) / stddev
        for name, stddev in stddevs.items()
        if (stddev or 0.0) > _ZERO_VARIANCE_TOLERANCE
    ]
    if not scaled:
        return materialized.withColumn("segment", F.lit(0))
    points = materialized.withColumn("features", array_to_vector(F.array(scaled)))
    return _fit_kmeans(points, num_segments).transform(points).drop("features")


def segment_means(segmented: DataFrame) -> DataFrame:
    """Return each segment's ticker count and unscaled feature means."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("tickers"), *(F.avg(name).alias(name) for name in FEATURES)
    )


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty."""
    for attempt in range(1, _MAX_FIT_ATTEMPTS + 1):
        kmeans = KMeans(
            k=num_segments,
            seed=attempt,
            initSteps=2 * attempt,
            maxIter=200,
            predictionCol="segment",
        )
        model = kmeans.fit(points)
        if min(model.summary.clusterSizes) > 0:
            break
    return model
