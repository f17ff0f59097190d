"""Reprocess the quarantine to recover intact records concatenated with junk or other records."""

import json
import logging
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import datetime

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.times import TIME_PATTERN
from logloom.ingest.records import LOADED, has_status, prepare_records
from logloom.ingest.usage_table import UsageTable
from logloom.messages import IGNORED_TEMPLATES
from logloom.sources.scratch import cached

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecoveryReport:
    """Counts of newly inserted entries and of malformed records with nothing to recover."""

    entries_recovered: int
    records_without_any: int


def recover_records(
    table: UsageTable, ignored: Collection[str] = IGNORED_TEMPLATES, zone: str = "UTC"
) -> RecoveryReport:
    """Append the complete, valid records embedded in the table's malformed ones. Idempotent.

    Each entry keeps the file and record_no of its quarantined record, and ``part_no`` gives its
    position among the records found there. Nothing is repaired or inferred, and the quarantine
    table is not modified.
    """
    malformed = table.open().quarantined().where("reason = 'malformed'")
    parts = malformed.select(
        "*", F.posexplode_outer(_extract_valid_records(F.col("record_text")))
    )
    parts = parts.selectExpr(
        "entry_id AS found_in",
        "file_name",
        "record_no",
        "line_id",
        "pos + 1 AS part_no",
        "col AS record_text",
    )
    with cached(
        prepare_records(parts, ["found_in", "part_no"], ignored, zone)
    ) as records:
        recovered_count = table.append(records.where(has_status(LOADED)))
        report = RecoveryReport(
            recovered_count, records.where("part_no IS NULL").count()
        )
    logger.info("%s", report)
    return report


def _extract_valid_records(text: Column) -> Column:
    """Extract valid records from left to right, trying each ``{`` outside earlier matches.

    This uses a UDF because Spark's JSON parsers do not report where an object ends.
    """
    timestamp_regex = re.compile(TIME_PATTERN.replace(r"\z", r"\Z"), re.ASCII)

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def iter_records(text: str, decoder: json.JSONDecoder) -> Iterator[str]:
        position = 0
        while (start := text.find("{", position)) >= 0:
            position = start + 1
            try:
                record, end = decoder.raw_decode(text, start)
                datetime.fromisoformat(
                    timestamp_regex.match(record.get("Timestamp"))[1]
                )
            except (ValueError, TypeError, RecursionError):
                continue
            if isinstance(record.get("Properties"), dict):
                yield text[start:end]
                position = end

    @F.pandas_udf("array<string>")
    def extract_records_udf(texts: pd.Series) -> pd.Series:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
        return texts.map(lambda text: list(iter_records(text or "", decoder)))

    return extract_records_udf(text)
