"""Health metrics for the feed of shipped log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.ingest.lines import deduplicate_lines
from logloom.ingest.records import IGNORED, REJECTED, has_status, parse_records
from logloom.streaming.monitor import Monitor


class FeedHealth(Monitor):
    """Count deliveries and total, rejected, ignored, late and missing lines per shipped file."""

    source = "log_lines"
    key = ("file_name",)
    max_delay = "INTERVAL 10 minutes"

    def changes(self, stream: DataFrame) -> DataFrame:
        # Only one streaming aggregation is allowed, so union the three inputs and aggregate once.
        deliveries = stream.select("file_name", F.lit(True).alias("delivery"))
        line_numbers = (
            stream.filter("line_no >= 1")
            .select("file_name", "line_no")
            .dropDuplicates()
        )
        lines = parse_records(deduplicate_lines(stream)).select(
            "file_name",
            "fate",
            "received_at",
            F.when(~has_status(REJECTED), F.col("logged_at")).alias("logged_at"),
        )
        is_late = F.col("received_at") > F.col("logged_at") + F.expr(self.max_delay)
        return (
            deliveries.unionByName(line_numbers, allowMissingColumns=True)
            .unionByName(lines, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count("delivery").alias("deliveries"),
                F.count("fate").alias("line_count"),
                F.count_if(has_status(REJECTED)).alias("rejected"),
                F.count_if(has_status(IGNORED)).alias("ignored"),
                F.count_if(is_late).alias("late_lines"),
                F.expr("coalesce(max(line_no), 0) - count(line_no)").alias(
                    "missing_lines"
                ),
                F.max("logged_at").alias("newest_logged_at"),
            )
        )
