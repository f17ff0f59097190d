"""Maintenance jobs. Each reads from a data folder and writes its table to ``output``."""

from pyspark.sql import DataFrame, SparkSession

from logloom.maintenance import history, rewrite
from logloom.sources.results import publish
from logloom.sources.scratch import new_output_folder
from logloom.sources.tables import read_table, usage_log


def partition_usage_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition the usage table by message kind and day, and return a partition summary."""
    output_dir = output or new_output_folder(spark, "partitioned_log")
    kinds = read_table(spark, data_dir, "message_kinds")
    partitioned = rewrite.partition_log(usage_log(spark, data_dir), kinds, output_dir)
    return rewrite.summarise_partitions(partitioned)


def deduplicate_usage_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the usage table without the duplicates caused by reloading a file."""
    output_dir = output or new_output_folder(spark, "repaired_log")
    deduplicated, _ = rewrite.write_deduplicated_log(
        usage_log(spark, data_dir), output_dir
    )
    return deduplicated


def saved_query_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each saved query with its validity interval."""
    versions = history.saved_query_history(usage_log(spark, data_dir))
    return publish(versions, output, "saved_query_history")
