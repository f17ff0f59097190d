"""A materialized request view, refreshed incrementally with each load."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.joins import skew_join
from logloom.plans.entries import all_not_null, get_request_ids, template_filter
from logloom.schema import USAGE_LOG
from logloom.sources.journal import Journal, filter_by_keys
from logloom.sources.results import ResultTable
from logloom.sources.scratch import write_scratch
from logloom.views.correlation import RequestView
from logloom.views.requests import COUNT_QUERY


class MaterializedView:
    """A request view materialized in ``folder``.

    A request's messages may arrive out of order and across loads. The view's messages are
    therefore journaled by load, and each refresh recomputes only the affected requests.
    """

    def __init__(
        self, spark: SparkSession, folder: str, view: RequestView = COUNT_QUERY
    ):
        self._view = view
        self._journal = Journal(f"{folder}/messages", "load_id")
        self._rows = ResultTable(spark, f"{folder}/rows", ["request_id"])

    def refresh(self, batch: DataFrame) -> None:
        """Upsert the requests affected by newly loaded entries. This operation is idempotent."""
        templates = [message.template for message in self._view.messages.values()]
        relevant = batch.filter(template_filter(templates, batch.columns)).filter(
            all_not_null("request_id")
        )
        load_id = f"load-{uuid.uuid4().hex}"
        labelled = relevant.select(*USAGE_LOG, F.lit(load_id).alias("load_id"))
        self._journal.append(labelled)
        journal = self._journal.read(labelled)

        is_new = F.col("load_id") == load_id
        incoming = journal.filter(is_new)
        messages = incoming.unionByName(
            _get_historical_messages(journal.filter(~is_new), incoming)
        )
        self._rows.upsert(self._view.over(messages))

    def read(self) -> DataFrame:
        """Return the view's rows for all entries loaded so far."""
        return self._rows.read()


def _get_historical_messages(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return previously loaded messages of the incoming requests, excluding reloaded entries.

    Few requests span loads, so they are identified from the history's request ids alone. Full
    messages are then read only from the loads that contain a match.
    """
    history_keys = history.select("request_id", "load_id")
    matched_keys, stats = write_scratch(
        skew_join(history_keys, get_request_ids(incoming), "request_id", "semi"),
        loads=F.collect_set("load_id"),
    )
    if not stats["rows"]:
        return history.limit(0)
    pruned_history = history.filter(F.col("load_id").isin(stats["loads"]))
    matched_messages = filter_by_keys(pruned_history, matched_keys.select("request_id"))
    return write_scratch(
        matched_messages.join(incoming.select("entry_id"), "entry_id", "anti")
    )[0]
