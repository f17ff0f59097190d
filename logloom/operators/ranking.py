"""Top-N rows and exact percentiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.joins import skew_join
from logloom.operators.ordered import with_running_values


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark pushes limits of up to 1000 below the shuffle, so a skewed group shuffles only ``n``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles (0 to 100) of ``value_col`` for each group.

    Keys and values must not be null. ``percentile_disc`` would hold all of a group's values in
    one task's memory; this uses a distributed cumulative histogram instead.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    cumulative = with_running_values(
        histogram, keys, [value_col], sums={"_covered": F.col("_rows")}
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("_covered") * 100 >= F.col("_size") * percent, F.col(value_col)
            )
        )

    percentile_cols = [
        percentile(percent).alias(name) for name, percent in percentiles.items()
    ]
    return (
        skew_join(cumulative, group_sizes, list(keys))
        .groupBy(*keys)
        .agg(*percentile_cols)
    )
