"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom.sources.paths import StoragePath


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="logloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder, for jobs with no output folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def write_scratch(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` as a temporary table and return it with its observed metrics.

    The metrics are the row count (``rows``) and any ``aggregates``. Iterative jobs use this instead
    of ``checkpoint``: the metrics need no extra pass, and Spark knows a table's actual size,
    whereas a checkpoint inherits a size estimate that every join multiplies.
    """
    spark = frame.sparkSession
    checkpoint_dir = StoragePath(spark, get_checkpoint_folder(spark))
    path = str(
        checkpoint_dir.make_temporary_folder(f"scratch-{uuid.uuid4().hex}") / "rows"
    )
    observation = Observation()
    metrics = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **aggregates}.items()
    ]
    frame.observe(observation, *metrics).write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path), observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
