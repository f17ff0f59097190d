"""Split log files into individual records.

Records may be newline-delimited, concatenated or pretty-printed. A record starts at each ``{``
that follows a newline or a ``}`` and has "Timestamp" as its first key. Brace counting would break
on braces inside strings and lose everything after a truncated record; this rule resynchronizes at
the next record. It never matches inside a string, where the quotes would be escaped.

In *line mode* each line is one record instead, so its keys may appear in any order.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import WHITE_SPACE_PATTERN, strip
from logloom.sources.folders import resolve_filesystem
from logloom.sources.paths import StoragePath

# Files are read in byte ranges of about this size, one task per range.
RANGE_BYTES = 16 * 2**20

_SEARCH_BYTES = 2**16
_BATCH_BYTES = 2**20
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORD_START_PATTERN = rf'\{{{WHITE_SPACE_PATTERN}*"Timestamp"{WHITE_SPACE_PATTERN}*:'
_RECORD_BOUNDARY_PATTERN = (
    rf"(?:\n|\}}{WHITE_SPACE_PATTERN}*+)(?={_RECORD_START_PATTERN})"
)
# Matches up to and including the next newline or "}" that precedes a record start.
_RECORD_BODY_PATTERN = rf"(?:[^\n}}]+|\n(?!{_RECORD_START_PATTERN})|\}}(?!{WHITE_SPACE_PATTERN}*+{_RECORD_START_PATTERN}))*+[\n}}]?"


def frame_records(files: DataFrame) -> DataFrame:
    """Split (file_name, file_text) rows into (file_name, record_no, record_text) rows.

    Records are trimmed and numbered from 1, whether valid or not. Text before the first record
    start also counts as a record, so only whitespace is dropped.
    """
    text = F.col("file_text")
    content = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return files.select("file_name", F.posexplode(_split_records(content))).selectExpr(
        "file_name", "pos + 1L AS record_no", "col AS record_text"
    )


def read_records(
    spark: SparkSession,
    folder: StoragePath,
    sizes: Mapping[str, int],
    *,
    line_mode: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read each file up to its byte count in ``sizes`` and split it as ``frame_records`` does.

    An unreadable file produces a row with a ``read_error``, and its other rows are unreliable.
    File content is never shuffled or persisted. To number the records, an initial pass counts
    them in every range except each file's last.
    """
    ranges = [
        {
            "file_name": name,
            "size": size,
            "start": start,
            "end": min(start + range_bytes, size),
        }
        for name, size in sizes.items()
        for start in range(0, max(size, 1), range_bytes)
    ]
    records = _split_records(F.col("content").cast("string"), line_mode)
    counts_by_range = {}
    if non_final_ranges := [split for split in ranges if split["end"] < split["size"]]:
        counts = _read_ranges(spark, folder, non_final_ranges, line_mode)
        counts = counts.select(
            "file_name", "end", "read_error", F.size(records).alias("records")
        )
        counts_by_range = {(row.file_name, row.end): row for row in counts.collect()}

    running_totals = Counter()
    for split in ranges:
        previous = counts_by_range.get((split["file_name"], split["start"]))
        running_totals[split["file_name"]] += previous.records if previous else 0
        split["records_before"] = running_totals[split["file_name"]]
        split["count_error"] = previous and previous.read_error or ""

    error = F.coalesce("read_error", F.nullif("count_error", F.lit(""))).alias(
        "read_error"
    )
    return (
        _read_ranges(spark, folder, ranges, line_mode)
        .select("file_name", "records_before", error, F.posexplode_outer(records))
        .filter("pos IS NOT NULL OR read_error IS NOT NULL")
        .selectExpr(
            "file_name",
            "records_before + pos + 1 AS record_no",
            "col AS record_text",
            "read_error",
        )
    )


def decode_file_name(column: str = "_metadata.file_name") -> Column:
    """Decode the input file name. Spark reports it URL-encoded, except for plus signs."""
    return F.url_decode(F.replace(column, F.lit("+"), F.lit("%2B"))).alias("file_name")


def _split_records(text: Column, line_mode: bool = False) -> Column:
    matches = F.regexp_extract_all(
        text, F.lit(r"[^\n]+" if line_mode else _RECORD_BODY_PATTERN), 0
    )
    return F.array_remove(F.transform(matches, strip), "")


def _read_ranges(
    spark: SparkSession, folder: StoragePath, ranges: list[dict], line_mode: bool
) -> DataFrame:
    """Read each byte range, aligned to record boundaries, into ``content`` or ``read_error``.

    Tasks open the files directly because Spark's readers skip some file names and fail on others.
    """
    filesystem, path = resolve_filesystem(folder)
    boundary_regex = re.compile(
        b"\n" if line_mode else _RECORD_BOUNDARY_PATTERN.encode()
    )
    bom = _BYTE_ORDER_MARK.encode()

    def find_boundary(file: pa.NativeFile, offset: int, size: int) -> int:
        # Search windows overlap and end at fixed offsets, so all searches see the same boundaries.
        # A boundary with too much whitespace to fit in a window only makes the range longer.
        while 0 < offset < size:
            next_offset = (offset // _SEARCH_BYTES + 1) * _SEARCH_BYTES
            window = file.read_at(
                min(next_offset + _SEARCH_BYTES, size) - offset, offset
            )
            if match := boundary_regex.search(window):
                return offset + match.end()
            offset = next_offset
        return min(offset, size)

    def read_range(split: dict) -> tuple[memoryview, str | None]:
        try:
            with filesystem.open_input_file(f"{path}/{split['file_name']}") as file:
                start, end = (
                    find_boundary(file, split[k], split["size"])
                    for k in ("start", "end")
                )
                content = file.read_at(end - start, start)
        except OSError as error:
            return memoryview(b""), str(error)
        bom_length = len(bom) if not start and content.startswith(bom) else 0
        return memoryview(content)[bom_length:], None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for row_no, split in enumerate(batch.to_pylist(), 1):
                results.append(read_range(split))
                buffered_bytes += len(results[-1][0])
                if buffered_bytes >= _BATCH_BYTES or row_no == len(batch):
                    yield from _build_content_batches(
                        batch[row_no - len(results) : row_no], results
                    )
                    results, buffered_bytes = [], 0

    ranges_df = spark.createDataFrame(pa.Table.from_pylist(ranges))
    total_bytes = sum(split["end"] - split["start"] for split in ranges)
    # Use a multiple of the core count so that no core idles during the last wave of tasks.
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * (total_bytes // (num_cores * RANGE_BYTES) + 1)
    repartitioned = ranges_df.repartition(min(num_tasks, len(ranges)))
    return repartitioned.mapInArrow(
        read_partition, f"{ranges_df.schema.toDDL()}, content binary, read_error string"
    )


def _build_content_batches(
    ranges: pa.RecordBatch, results: Sequence[tuple[memoryview, str | None]]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges with their read results. A large last range gets its own zero-copy batch."""
    contents, errors = zip(*results)
    if len(contents) > 1 and len(contents[-1]) > _BATCH_BYTES:
        yield from _build_content_batches(ranges[:-1], results[:-1])
        yield from _build_content_batches(ranges[-1:], results[-1:])
        return
    data = pa.py_buffer(b"".join(contents) if len(contents) > 1 else contents[0])
    offsets = pa.array(accumulate(map(len, contents), initial=0), pa.int32()).buffers()[
        1
    ]
    content = pa.Array.from_buffers(pa.binary(), len(contents), [None, offsets, data])
    ranges = ranges.append_column("content", content)
    yield ranges.append_column("read_error", pa.array(errors, pa.string()))
