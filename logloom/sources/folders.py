"""List, copy and move log files.

Lookups, copies and moves run on the executors using Arrow file systems, so no file contents pass
through the driver. All are idempotent, so task retries are safe.
"""

import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from logloom.sources.paths import StoragePath

LISTING_SCHEMA = "file_name string, size bigint"


def resolve_filesystem(folder: StoragePath) -> tuple[fs.FileSystem, str]:
    """Return a serializable Arrow file system for ``folder`` and the path within it."""
    scheme, _, rest = folder.uri.partition(":")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def list_files(spark: SparkSession, folder: StoragePath) -> DataFrame:
    """List (file_name, size) for files directly in ``folder``; empty if it does not exist."""
    filesystem, path = resolve_filesystem(folder)
    infos = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    files = [info for info in infos if info.is_file]
    listing = {
        "file_name": pa.array([info.base_name for info in files], pa.string()),
        "size": pa.array([info.size for info in files], pa.int64()),
    }
    return spark.createDataFrame(pa.table(listing), LISTING_SCHEMA)


def look_up_files(file_names_df: DataFrame, folder: StoragePath) -> DataFrame:
    """Return (file_name, size) for the given files that exist in ``folder``, without listing it."""
    filesystem, path = resolve_filesystem(folder)

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            infos = filesystem.get_file_info(
                [f"{path}/{name}" for name in batch[0].to_pylist()]
            )
            sizes = pa.array(
                [info.size if info.is_file else None for info in infos], pa.int64()
            )
            yield batch.append_column("size", sizes).filter(sizes.is_valid())

    return file_names_df.select("file_name").mapInArrow(stat_files, LISTING_SCHEMA)


def copy_files(files: DataFrame, origin: StoragePath, target: StoragePath) -> DataFrame:
    """Lazily copy the listed files, returning each file's ``error`` (null on success).

    Each copy uses a temporary name until it is complete, so a load never reads a partial file.
    """
    origin_fs, origin_path = resolve_filesystem(origin)
    target_fs, target_path = resolve_filesystem(target)

    def copy_file(name: str, size: int) -> None:
        temp_path = f"{target_path}/.copy-{uuid.uuid4().hex}"
        try:
            with (
                origin_fs.open_input_stream(f"{origin_path}/{name}", None) as reader,
                target_fs.open_output_stream(temp_path, None) as writer,
            ):
                shutil.copyfileobj(reader, writer)
            target_fs.move(temp_path, f"{target_path}/{name}")
        except OSError:
            with suppress(OSError):
                target_fs.delete_file(temp_path)
            raise

    return _for_each_file(files, copy_file)


def move_files(files: DataFrame, origin: StoragePath, target: StoragePath) -> DataFrame:
    """Lazily move the listed files, returning each file's ``error`` (null on success).

    Both folders must be on the same file system. A file whose size has changed since it was listed
    is not moved. Nothing is overwritten: name collisions are resolved with a numeric suffix.
    """
    filesystem, origin_path = resolve_filesystem(origin)
    _, target_path = resolve_filesystem(target)

    def move_file(name: str, size: int) -> None:
        source = filesystem.get_file_info(f"{origin_path}/{name}")
        destination = f"{target_path}/{name}"
        if not source.is_file and filesystem.get_file_info(destination).is_file:
            return
        if source.size != size:
            raise OSError("the file has changed since it was listed")
        suffixes = count(1)
        while filesystem.get_file_info(destination).type != fs.FileType.NotFound:
            destination = f"{target_path}/{name}.{next(suffixes)}"
        filesystem.move(source.path, destination)

    return _for_each_file(files, move_file)


def _for_each_file(files: DataFrame, action: Callable[[str, int], None]) -> DataFrame:
    def try_action(file: dict) -> str | None:
        try:
            action(file["file_name"], file["size"])
        except OSError as error:
            return str(error)
        return None

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = pa.array(
                [try_action(file) for file in batch.to_pylist()], pa.string()
            )
            yield batch.append_column("error", errors)

    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = files.select("file_name", "size").repartition(
        num_partitions, "file_name"
    )
    return repartitioned_df.mapInArrow(
        process_batches, f"{LISTING_SCHEMA}, error string"
    )
