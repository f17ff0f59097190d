"""Model outputs and their evaluation metrics."""

import json
import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.paths import StoragePath
from logloom.sources.scratch import new_output_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's output and its holdout metrics. A metric is None if there is no holdout data."""

    rows: DataFrame
    metrics: dict[str, float | None]

    def report(self, folder: str) -> DataFrame:
        """Log the metrics, write them to ``metrics.json`` in ``folder``, and return the rows."""
        logger.info("%s: %s", folder, self.metrics)
        path = StoragePath(self.rows.sparkSession, f"{folder}/metrics.json")
        path.create(json.dumps(self.metrics, indent=2))
        return self.rows


def new_run_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a unique folder path for a training run, so earlier models are never overwritten."""
    run_name = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return f"{output or new_output_folder(spark, job_name)}/{run_name}"


def before(day: date, timestamp_col: str = "logged_at") -> Column:
    """Return a predicate that is true when ``timestamp_col`` is before the start of ``day``."""
    return F.col(timestamp_col) < F.lit(day).cast("timestamp_ntz")
