"""A join that lets adaptive query execution (AQE) split skewed partitions."""

from pyspark.sql import Column, DataFrame


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join ``left`` to a DataFrame that has just been grouped or joined on the same key.

    AQE splits a skewed partition only if both sides of a join come directly from a shuffle.
    Spark would reuse the partitioning of ``right`` and leave all of a hot key's rows in one task.
    Passing ``right`` through a generator forces a new shuffle of that smaller side.
    """
    return left.join(right.selectExpr("inline(array(struct(*)))"), on, how)
