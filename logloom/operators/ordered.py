"""Running sums, previous values and as-of joins over groups of any size.

A plain window sorts each group in one task, so a service account with a third of all rows would
cause a straggler. Here rows are range-partitioned into slices by (keys, order) using sampled
boundaries, so a large group spans many slices. The window runs per slice, and each slice is then
adjusted by the carry-over from the group's earlier slices. The boundaries do not affect the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logloom.functions.times import epoch_micros
from logloom.sources.scratch import checkpoint

# Spark config key for the mean number of rows per slice.
SLICE_ROWS_KEY = "spark.logloom.sliceRows"
_DEFAULT_SLICE_ROWS = 20_000

# Inputs that yield fewer sampled boundaries than this are too small to be worth slicing.
_MIN_BOUNDARIES = 4

# Limits how much is collected and broadcast. Beyond this limit, slices grow instead.
_MAX_BOUNDARIES = 2**15 - 1

_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the configured mean number of rows per slice. Smaller groups need no splitting."""
    return int(spark.conf.get(SLICE_ROWS_KEY, str(_DEFAULT_SLICE_ROWS)))


def with_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and previous values per group of ``keys``, ascending by ``order_by``.

    Each column in ``sums`` totals its integer value up to and including the current row. Each
    column in ``previous`` holds the last non-null value before the current row. Ties in
    ``order_by`` are broken arbitrarily.
    """
    sums, previous = sums or {}, previous or {}
    rows = checkpoint(rows.withColumns({**sums, **previous}))
    columns = rows.columns
    sort_key = F.struct(*keys, *order_by)
    boundaries, num_boundaries = _choose_boundaries(rows, sort_key)
    rows = rows.withColumn(
        "_slice", _find_slice_index(sort_key, boundaries, num_boundaries)
    )

    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    windowed = rows.withColumns(
        {
            name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
            for name in sums
        }
        | {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in previous
        }
    )
    if num_boundaries:
        carry_over = _compute_carry_over(
            rows, keys, sort_key, boundaries, list(sums), list(previous)
        )
        join_condition = F.col("_group") == F.struct("_slice", *keys)
        windowed = windowed.join(
            F.broadcast(carry_over), join_condition, "left"
        ).withColumns(
            {
                name: F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))
                for name in sums
            }
            | {name: F.coalesce(name, f"_carried.{name}") for name in previous}
        )
    return windowed.select(*columns)


def _choose_boundaries(rows: DataFrame, sort_key: Column) -> tuple[Column, int]:
    """Sample the slices' lower boundaries, returning a sorted constant array and its length."""
    sampled = rows.sample(1 / get_rows_per_slice(rows.sparkSession), seed=1)
    sampled_keys = sampled.select(sort_key.alias("position"))
    boundary_keys = sampled_keys.orderBy(F.xxhash64("position")).limit(_MAX_BOUNDARIES)
    serialised = {
        row[0]
        for row in boundary_keys.select(
            F.to_json("position", _TIMESTAMP_FORMAT_OPTIONS)
        ).collect()
    }
    if len(serialised) < _MIN_BOUNDARIES:
        serialised.clear()
    array_type = ArrayType(sampled_keys.schema["position"].dataType)
    boundaries = F.from_json(
        F.lit(f"[{','.join(serialised)}]"), array_type, _TIMESTAMP_FORMAT_OPTIONS
    )
    return F.sort_array(boundaries), len(serialised)


def _find_slice_index(
    sort_key: Column, boundaries: Column, num_boundaries: int
) -> Column:
    """Count the boundaries at or before ``sort_key`` using binary search."""
    strides = F.lit(
        [2**power for power in reversed(range(num_boundaries.bit_length() or 1))]
    )

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.get(boundaries, next_index - 1) <= sort_key, next_index
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _compute_carry_over(
    rows: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    boundaries: Column,
    sums: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    """Compute the running values just before each boundary, for the group that it splits."""
    boundary_groups = rows.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(boundaries)
    )
    boundary_groups = boundary_groups.select(
        F.struct(F.col("pos").alias("_slice"), *(f"col.{key}" for key in keys)).alias(
            "_group"
        )
    )
    subtotals = (
        rows.withColumn("_group", F.struct("_slice", *keys))
        .join(F.broadcast(boundary_groups), "_group", "semi")
        .unionByName(boundary_groups, allowMissingColumns=True)
        .groupBy("_group")
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
                for name in previous
            ),
        )
        .select("_group.*", *sums, *previous)
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    return subtotals.select(
        F.struct((F.col("_slice") + 1).alias("_slice"), *keys).alias("_group"),
        F.struct(
            *(F.sum(name).over(group_window).alias(name) for name in sums),
            *(
                F.last(name, ignorenulls=True).over(group_window).alias(name)
                for name in previous
            ),
        ).alias("_carried"),
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group as the column ``name``."""
    return with_running_values(rows, keys, order_by, sums={name: F.lit(1)})


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    name: str,
    *,
    forward: bool = False,
    same_time: bool = True,
) -> DataFrame:
    """Join each row to the nearest event with the same key, as the struct ``name`` (null if none).

    Both sides need ``key`` and logged_at. The nearest event is the latest one before the row or,
    if ``forward``, the earliest after it. Exact timestamp matches are allowed if ``same_time``.
    Ties between events are broken by the highest entry_id. Null keys and timestamps never match.

    Both sides are unioned into one timeline, which avoids a many-to-many join.
    """
    has_key_and_time = F.col(key).isNotNull() & F.col("logged_at").isNotNull()
    sort_time = epoch_micros(F.col("logged_at")) * (-1 if forward else 1)
    # The hash is only a salt that spreads rows with equal or null timestamps across slices.
    left = rows.select(
        key,
        sort_time.alias("_tick"),
        F.lit(1 if same_time else -1).alias("_turn"),
        F.xxhash64(*rows.columns).cast("string").alias("_tie"),
        F.struct(*rows.columns).alias("_row"),
    )
    right = events.filter(has_key_and_time).select(
        key,
        sort_time.alias("_tick"),
        F.lit(0).alias("_turn"),
        F.col("entry_id").alias("_tie"),
        F.struct(*events.drop(key).columns).alias(name),
    )
    timeline = left.unionByName(right, allowMissingColumns=True)
    filled = with_running_values(
        timeline, [key], ["_tick", "_turn", "_tie"], previous={name: F.col(name)}
    )
    return filled.filter(F.col("_turn") != 0).select("_row.*", name)
