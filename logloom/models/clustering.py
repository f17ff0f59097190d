"""k-means that gives the same segments on every run and on any cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sources.scratch import write_scratch

_POINTS_PER_TASK = 50_000


def assign_segments(
    points: DataFrame, key: str, count: int, **k_means_options: str | int
) -> DataFrame:
    """Add a ``segment`` below ``count`` to rows that have a unique ``key`` and ``features``.

    k-means draws its first centres per partition, so the points are laid out by their key alone.
    Some segments may stay empty.
    """
    points, figures = write_scratch(points)
    count = min(count, figures["rows"])
    if count < 2:
        return points.withColumn("segment", F.lit(0))
    tasks = figures["rows"] // _POINTS_PER_TASK + 1
    laid_out = points.repartition(tasks, key).sortWithinPartitions(key)
    learner = KMeans(k=count, seed=1, predictionCol="segment", **k_means_options)
    return learner.fit(laid_out).transform(points)
