"""Approximate distinct user, session and request counts for any period, from daily HLL sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import day_of
from logloom.plans.entries import all_not_null

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14

_SKETCH_COLUMNS = {
    "users": "user_name",
    "sessions": "session_id",
    "requests": "request_id",
}


def _build_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, so hash the values first to count those too.
    return F.hll_sketch_agg(
        F.when(all_not_null(column), F.xxhash64(column)), _HLL_PRECISION
    )


def daily_sketches(log: DataFrame) -> DataFrame:
    """Return one row of bounded size per day, with the entry count and three mergeable sketches."""
    grouped_by_day = log.filter(all_not_null("logged_at")).groupBy(
        day_of("logged_at").alias("log_date")
    )
    sketches = (
        _build_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items()
    )
    return grouped_by_day.agg(F.count("*").alias("entries"), *sketches)


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Merge ``daily_sketches`` to estimate distinct counts per day, week, month and overall."""
    periods = sketches.selectExpr(
        "*",
        """stack(4, 'day', log_date, 'week', trunc(log_date, 'week'),
                    'month', trunc(log_date, 'month'), 'all', NULL) AS (grain, period_start)""",
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("entries").alias("entries"), *estimates
    )
