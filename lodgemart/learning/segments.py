"""Customer segmentation by stays and spend."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.frames import create_local_df, alias_columns
from lodgemart.reports.customers import aggregate_customer_activity
from lodgemart.sources.scratch import materialize
from lodgemart.staging.layer import Staging

NUM_SEGMENTS = 5
BEHAVIOUR_COLUMNS = ("stays", "room_revenue", "pos_lines", "fb_amount")
# Distances below this are treated as floating-point error in the centroid.
_DISTANCE_TOLERANCE = 1e-9


def standardise_features(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Build a ``point`` array of log-transformed measures with zero mean and unit variance."""
    log_exprs = {
        name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0)))
        for name in measures
    }
    log_df = materialize(df.select(key, *alias_columns(log_exprs)))
    stats = log_df.select(
        [F.struct(F.avg(m), F.stddev_pop(m), F.min(m) < F.max(m)) for m in measures]
    ).first()
    z_scores = [
        (F.col(measure) - mean) / stddev if has_variance else F.lit(0.0)
        for measure, (mean, stddev, has_variance) in zip(measures, stats)
    ]
    return log_df.select(key, F.array(*z_scores).alias("point"))


def _with_distances(clustered_df: DataFrame, width: int) -> tuple[DataFrame, set[int]]:
    """Add each point's ``distance`` to its centroid; also return the non-empty segment ids."""
    point = F.col("point")
    means = clustered_df.groupBy("segment").agg(
        F.array(*[F.avg(point[i]) for i in range(width)])
    )
    # Safe to collect: one row per segment.
    centroid_rows = means.collect()
    centroids = create_local_df(
        clustered_df.sparkSession, centroid_rows, "segment int, centre array<double>"
    )
    squared_diffs = [(point[i] - F.col("centre")[i]) ** 2 for i in range(width)]
    distances_df = clustered_df.join(F.broadcast(centroids), "segment").withColumn(
        "distance", F.sqrt(sum(squared_diffs))
    )
    return distances_df, {row.segment for row in centroid_rows}


def k_means_segments(points: DataFrame, width: int, count: int) -> DataFrame:
    """Add a k-means ``segment`` and centroid ``distance``, reseeding empty segments if possible."""
    if points.isEmpty():
        return points.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})
    features_df = points.withColumn("features", array_to_vector("point"))
    model = KMeans(k=count, seed=1, maxIter=50, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    clustered_df = model.transform(features_df).drop("features")
    while True:
        distances_df, used_segments = _with_distances(clustered_df, width)
        empty_segments = set(range(count)) - used_segments
        # Reseed an empty segment with the point farthest from its centroid.
        farthest = (
            distances_df.orderBy(F.desc("distance")).first() if empty_segments else None
        )
        if farthest is None or farthest.distance < _DISTANCE_TOLERANCE:
            return distances_df
        new_segment = F.when(
            F.col("point") == F.lit(farthest.point), min(empty_segments)
        )
        clustered_df = clustered_df.withColumn(
            "segment", new_segment.otherwise(F.col("segment"))
        )


def guest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active customer to one of five segments based on stays and spend."""
    staging = Staging.of(spark, data_dir)
    active_customers = aggregate_customer_activity(staging).join(
        staging.known_customers(), "customer_id"
    )
    points = standardise_features(active_customers, "customer_id", BEHAVIOUR_COLUMNS)
    return k_means_segments(points, len(BEHAVIOUR_COLUMNS), NUM_SEGMENTS).select(
        "customer_id", "segment", "distance"
    )
