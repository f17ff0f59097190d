"""Read and write web archives (WARC) as a table with one row per record ID and chunk number.

Payloads are streamed between Spark and the archive files in chunks of bounded size, and digests
are computed incrementally, so a record can be much larger than a task's memory. Tasks read and
write the files directly through Arrow filesystems.
"""

import gzip
import io
import uuid
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.frames import Batches, map_batches, sanitize_text
from logloom.llm.warc_format import RecordWriter, read_chunks, format_digest
from logloom.operators.joins import skew_join
from logloom.sources.folders import resolve_filesystem
from logloom.sources.paths import StoragePath
from logloom.sources.scratch import write_scratch

CHUNK_BYTES = 1 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MANIFEST_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "records": pa.int64()}
)
_CHUNKS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "data": pa.binary(),
        "payload_end": pa.int64(),
        "digest": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "intact": pa.bool_(),
    }
)
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1000


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new ``archive_dir``; return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest page_id
    is stored as a response and the others as revisit records that refer to it. Output rolls over
    to a new file after ``file_bytes``. Each task attempt writes its own files, and only those
    listed in the manifest are part of the output, so retries do not create duplicates.

    A null html becomes an empty payload, a null url becomes about:blank, and a null page_id ranks
    lowest. Duplicate rows produce records with the same ID, and page_id ties are broken by url.
    Other columns are ignored, and empty input produces no archive files.
    """
    spark = pages.sparkSession
    target = StoragePath(spark, archive_dir)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    target.make_folder()
    filesystem, path = resolve_filesystem(target)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Batches) -> Batches:
        chunks = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_chunk in chunks:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            with filesystem.open_output_stream(
                f"{path}/{file_name}", None, _BATCH_BYTES
            ) as file:
                writer = RecordWriter(file)
                for chunk in chain([first_chunk], chunks):
                    _write_chunk(writer, chunk, warc_date)
                    record_count += chunk["is_last"]
                    if chunk["is_last"] and file.tell() >= file_bytes:
                        break
                file_size = file.tell()
            yield pa.record_batch(
                [[file_name], [file_size], [record_count]], _MANIFEST_SCHEMA
            )

    chunks = _split_into_chunks(_plan_records(pages, min_revisit_bytes), chunk_bytes)
    map_batches(chunks, write_partition, _MANIFEST_SCHEMA).write.parquet(
        str(target / "manifest")
    )
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the (file_name, size, records) manifest that ``write_archives`` wrote to ``archive_dir``."""
    return spark.read.parquet(f"{archive_dir}/manifest")


def read_chunk_table(
    files: DataFrame, archive_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read payload chunks from the plain or gzipped archives listed by ``file_name`` in ``files``.

    The columns are file_name, record_id, chunk_number, data, payload_end, digest, fields and
    intact. ``digest`` is the SHA-1 of the payload's first ``payload_end`` bytes. ``fields`` and
    ``intact`` are null except on a record's last chunk. An empty payload produces one empty chunk.
    A truncated or non-WARC file fails the job.
    """
    spark = files.sparkSession
    filesystem, path = resolve_filesystem(StoragePath(spark, archive_dir))

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for file_name in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            with filesystem.open_input_stream(
                f"{path}/{file_name}", None, CHUNK_BYTES
            ) as file:
                uncompressed = (
                    gzip.GzipFile(fileobj=file) if file_name.endswith(".gz") else file
                )
                for chunk in read_chunks(io.BufferedReader(uncompressed), chunk_bytes):
                    rows.append({"file_name": file_name, **chunk})
                    buffered_bytes += _ROW_BYTES + len(chunk["data"])
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)

    file_names = files.select("file_name")
    return map_batches(
        file_names.repartitionByRange(max(file_names.count(), 1), "file_name"),
        read_partition,
        _CHUNKS_SCHEMA,
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the payload size and digest computed during the read.

    The columns are file_name, record_id, record_type, url, page_id, payload_bytes, payload_digest,
    intact and refers_to. A revisit gets the payload size and digest of the response it references,
    and that response's page_id as refers_to. All three are null if the response is not in ``chunks``.
    """
    fields = F.col("fields")
    records = chunks.filter(fields.isNotNull()).select(
        "file_name",
        "record_id",
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["page-id"].try_cast("long").alias("page_id"),
        F.col("payload_end").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "intact",
        fields["warc-refers-to"].alias("response_id"),
    )
    records, _ = write_scratch(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    responses = non_revisits.selectExpr(
        "record_id AS response_id",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_revisits = skew_join(revisits, responses.distinct(), "response_id", "left")
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (capture, digest, size, response, payload); revisits have a response and no payload.

    The aggregation groups by digest and does not shuffle payloads. Duplicate digests are
    materialized first so that Spark knows the table's size: it is broadcast if small, and
    otherwise uses a shuffle join that can split skewed keys.
    """
    payload = sanitize_text("html").cast("binary")
    url = F.coalesce(F.nullif(sanitize_text("url"), F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    captures = pages.select(
        F.struct(
            F.col("page_id").cast("long").alias("page_id"), url.alias("url")
        ).alias("capture"),
        F.sha1(payload).alias("digest"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    digest_groups = captures.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_groups = digest_groups.agg(
        F.max("capture").alias("response"), F.count("*").alias("captures")
    )
    responses, _ = write_scratch(digest_groups.filter("captures > 1").drop("captures"))

    is_revisit = F.col("response") != F.col("capture")
    return captures.join(responses, "digest", "left").withColumns(
        {
            "response": F.when(is_revisit, F.col("response")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split payloads without a shuffle, so that each record's chunks stay in order in one task."""
    chunk_number = F.col("chunk_number")
    last_chunk_number = F.greatest(
        F.ceil(F.octet_length("payload") / chunk_bytes).cast("int") - 1, F.lit(0)
    )
    return records.withColumn(
        "chunk_number", F.explode(F.sequence(F.lit(0), last_chunk_number))
    ).select(
        F.when(
            chunk_number == 0, F.struct("capture", "digest", "size", "response")
        ).alias("record"),
        F.substring("payload", chunk_number * chunk_bytes + 1, chunk_bytes).alias(
            "data"
        ),
        (chunk_number == last_chunk_number).alias("is_last"),
    )


def _write_chunk(writer: RecordWriter, chunk: dict, warc_date: str) -> None:
    if record := chunk["record"]:
        capture = record["capture"]
        response = record["response"]
        digest = record["digest"]
        fields = {
            "WARC-Type": "revisit" if response else "response",
            "WARC-Record-ID": _build_record_id(capture, digest, warc_date),
            "WARC-Date": warc_date,
            "WARC-Target-URI": capture["url"],
            "WARC-Payload-Digest": format_digest(bytes.fromhex(digest)),
            "WARC-Profile": response and _REVISIT_PROFILE,
            "WARC-Refers-To": response
            and _build_record_id(response, digest, warc_date),
            "WARC-Refers-To-Target-URI": response and response["url"],
            "WARC-Refers-To-Date": response and warc_date,
            "Page-ID": capture["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        writer.begin(
            fields, _HTTP_HEAD % record["size"], 0 if response else record["size"]
        )
    writer.write(chunk["data"])
    if chunk["is_last"]:
        writer.end()


def _build_record_id(capture: dict, digest: str, warc_date: str) -> str:
    record_key = f"{capture['url']} {capture['page_id']} {digest} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
