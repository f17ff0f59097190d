"""Readers for the input tables, stored in one data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from logloom import schema
from logloom.session import configure

TABLES = {
    "usage_log": schema.USAGE_LOG,
    "analyst_log": schema.USAGE_LOG,
    "source_files": schema.FILE_TEXTS,
    "remote_files": schema.FILE_TEXTS,
    "archived_files": schema.FILE_LISTING,
    "log_lines": schema.LOG_LINES,
    "message_kinds": schema.MESSAGE_KINDS,
    "concepts": schema.CONCEPTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which is a single Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, plus any partition columns."""
    reader = configure(spark).read.schema(schema.to_ddl(TABLES[name]))
    return reader.parquet(table_path(data_dir, name))


def usage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usage table, which has one row per log entry."""
    return read_table(spark, data_dir, "usage_log")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read an input table as a stream of the files added to its folder."""
    reader = configure(spark).readStream.schema(schema.to_ddl(TABLES[name]))
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        table_path(data_dir, name)
    )
