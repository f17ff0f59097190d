"""Watch a log folder with Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.ingest.folder_load import FolderLoad, LoadOptions
from logloom.ingest.framing import decode_file_name
from logloom.ingest.selection import LOG_SUFFIX
from logloom.sources.streams import start_foreach_batch


def watch_folder(
    spark: SparkSession,
    options: LoadOptions,
    state_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each file that arrives in the source folder, exactly once across restarts.

    The query triggers every ``interval``, such as "1 minute"; without one it processes the
    available files and stops. The checkpoint in ``state_folder`` tracks the files already seen.

    The file source emits each file only once, but the current day's files must be deferred. It
    also skips empty files and names that start with a dot or an underscore. A full folder scan
    therefore picks up the remaining files after each start and each date change. A heartbeat
    stream guarantees a micro-batch for that scan even if no files arrive.
    """
    # Fail fast, rather than in the first micro-batch, if the folder or the table is missing.
    FolderLoad(spark, options)
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("pathGlobFilter", f"*{LOG_SUFFIX}")
        # By default, files more than a week older than the latest one are ignored.
        .option("maxFileAge", "36500d")
        # A micro-batch replayed after a crash may reference files that are already archived.
        .option("ignoreMissingFiles", True)
        .load(options.source)
        .select(decode_file_name())
    )
    heartbeat = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    last_full_scan_date = None

    def process_batch(batch: DataFrame) -> None:
        nonlocal last_full_scan_date
        # Coalesce: Spark plans a task per few files as if reading them, but only names are needed.
        file_names = batch.coalesce(spark.sparkContext.defaultParallelism)
        files, today = file_names.filter("file_name IS NOT NULL"), options.current_day
        if not files.isEmpty():
            FolderLoad(spark, options).run(only=files)
        if last_full_scan_date != today:
            FolderLoad(spark, options).run()
            last_full_scan_date = today

    events = file_stream.union(heartbeat.selectExpr("string(NULL) AS file_name"))
    return start_foreach_batch(
        events, process_batch, f"{state_folder}/progress", interval=interval
    )
