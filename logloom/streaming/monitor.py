"""Base class for streaming monitors.

Entire sessions can arrive days late and an audit must not drop them, so no monitor sets a
watermark: the result table is correct for all data seen so far, regardless of arrival order. Each
micro-batch upserts only the final rows for the keys it affects, so replaying it after a crash is
idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.sources.results import ResultTable
from logloom.sources.streams import start_foreach_batch


class Monitor(ABC):
    """A streaming job that stores its result table, state and checkpoint in ``folder``."""

    # Name of the source table, and the key columns used for upserts.
    source = "usage_log"
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = ResultTable(spark, f"{folder}/table", self.key)

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows are passed to ``store``."""

    def store(self, batch: DataFrame) -> None:
        """Upsert one micro-batch of ``changes`` into the result table."""
        self.table.upsert(batch)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process ``stream`` from the last checkpoint, every ``interval`` or once if omitted."""
        changes = self.changes(stream)
        return start_foreach_batch(
            changes, self.store, f"{self.folder}/progress", interval=interval
        )

    def read(self) -> DataFrame:
        """Return the current contents of the result table."""
        return self.table.read()
