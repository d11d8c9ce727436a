"""K-means clustering of readers by traffic channel mix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.columns import all_not_null, safe_divide, total
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGEVIEWS
from readerpulse.sources.workspace import materialize
from readerpulse.vocabulary import MAIN_CHANNELS

SHARES = [f"{name}_share" for name in MAIN_CHANNELS.values()]
SEGMENTS = 5
# Clustering converges when at most this fraction of readers would change segment.
CONVERGENCE_TOLERANCE = 0.002

Centroids = dict[int, list[float]]


def channel_mixes(pageviews: DataFrame) -> DataFrame:
    """Compute each reader's share of distinct pageviews in each of the main channels."""
    channel = F.col("session_channel_2")
    shares = [
        safe_divide(F.count_if(channel == label), F.count("*")).alias(share)
        for label, share in zip(MAIN_CHANNELS, SHARES)
    ]
    return (
        pageviews.where(
            all_not_null("user_id", "pageview_id") & channel.isin(*MAIN_CHANNELS)
        )
        .select("user_id", "pageview_id", channel)
        .distinct()
        .groupBy("user_id")
        .agg(*shares)
    )


def _initial_segment() -> Column:
    """Assign the initial segment by largest share, mapping both search channels to one segment."""
    position = F.array_position(F.array(*SHARES), F.greatest(*SHARES))
    return F.greatest(position - 2, F.lit(0)).cast("int")


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""
    candidates = []
    for segment, centroid in sorted(centroids.items()):
        diffs = [F.col(share) - value for share, value in zip(SHARES, centroid)]
        distance = sum(diff * diff for diff in diffs)
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    return F.array_min(F.array(*candidates))


def fit_segments(mixes: DataFrame) -> Column:
    """Fit k-means on distinct mixes, weighted by ``readers``, and return the segment expression.

    Initializing from each reader's dominant channel instead of at random keeps the segments
    stable across runs and guarantees a fit at least as good as that baseline grouping.
    """
    readers = F.col("readers")
    means = F.array(
        *(F.sum(F.col(share) * readers) / F.sum(readers) for share in SHARES)
    )
    assignment = _initial_segment()
    while True:
        centroids = dict(
            mixes.groupBy(assignment.alias("segment")).agg(means).collect()
        )
        if not centroids:
            return assignment
        reseeded = _reseed_empty_segment(mixes, centroids)
        nearest = _nearest_centroid(centroids | reseeded)["segment"]
        change_rate = safe_divide(
            total(F.when(nearest != assignment, readers)), F.sum(readers)
        )
        if not reseeded and mixes.agg(change_rate).first()[0] <= CONVERGENCE_TOLERANCE:
            return assignment
        assignment = nearest


def _reseed_empty_segment(mixes: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty segment with the mix farthest from its nearest centroid.

    Return an empty dict if no segment is empty or every mix coincides with a centroid.
    """
    empty_segments = [
        segment for segment in range(SEGMENTS) if segment not in centroids
    ]
    if not empty_segments:
        return {}
    distance_and_mix = F.struct(
        _nearest_centroid(centroids)["distance"], F.array(*SHARES)
    )
    distance, mix = mixes.agg(F.max(distance_and_mix)).first()[0]
    return {empty_segments[0]: mix} if distance > 1e-18 else {}


def reader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readers into five segments by traffic channel mix."""
    readers = materialize(channel_mixes(Inputs(spark, data_dir).read(PAGEVIEWS)))
    mixes = materialize(readers.groupBy(*SHARES).agg(F.count("*").alias("readers")))
    return readers.withColumn("segment", fit_segments(mixes))
