"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logloom.session import configure, set_defaults

# Cap the batch size in bytes, since a batch of documents can grow tenfold or more in Python.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Batches = Iterator[pa.RecordBatch]


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings and limit the size of Arrow batches sent to Python."""
    set_defaults(configure(spark), _ARROW_BATCH_CONF)
    return spark


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to valid UTF-8. Nulls become empty strings and invalid bytes become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a key that distinguishes documents even when IDs are null or duplicated.

    Identical rows get the same key.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(sanitize_text()).alias("text_hash"))


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Expand a struct with ``field_names`` into columns, replacing any columns of those names."""
    replaced_cols = [df[name] for name in df.columns if name.lower() in field_names]
    return df.select("*", F.inline(F.array(struct_col))).drop(*replaced_cols)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[Iterator[pa.Array]], Batches],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``compute`` to batches of ``input_col`` and add the resulting columns.

    Only ``input_col`` is sent to Python, and only once. No shuffle is required.
    """
    configure_session(df.sparkSession)

    @F.arrow_udf(from_arrow_schema(schema))
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _release_memory_after(compute(batches)):
            yield batch.to_struct_array()

    return with_struct_fields(df, compute_udf(input_col), schema.names)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size."""
    configure_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _release_memory_after(transform(batches)),
        from_arrow_schema(schema),
    )


def broadcast_if(should_broadcast: bool, df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``should_broadcast`` is true; otherwise return ``df`` unchanged."""
    return F.broadcast(df) if should_broadcast else df


def _release_memory_after(batches: Batches) -> Batches:
    """Yield all batches, then release unused Arrow memory.

    Python workers are reused across tasks and would otherwise retain their peak memory while idle.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
