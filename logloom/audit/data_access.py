"""Audit data fetches, exports and count queries against earlier activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.aggregates import earliest_entry
from logloom.functions.json import Each, Int, Text, Uuid
from logloom.functions.times import day_of
from logloom.messages import Kind
from logloom.operators.joins import skew_join
from logloom.operators.ordered import with_running_values, as_of_join
from logloom.plans.access import APPROVAL_FIELDS, NO_EXPIRY
from logloom.plans.entries import entries, all_not_null

_ENTRY_COLUMNS = ("entry_id", "user_name", "session_id", "logged_at")
_DATA_ACCESS_KINDS = (Kind.DATASET_START, Kind.DEMOGRAPHICS_START, Kind.REDCAP_EXPORT)


def audit_identified_access(log: DataFrame) -> DataFrame:
    """Classify each fetch and export by the attestation in effect for its session at the time.

    The finding is ``no_login``, ``not_identified``, or for identified access ``undocumented``,
    ``expired`` or ``documented``. An approval is still valid on its expiration date.
    """
    logins = (
        entries(log, Kind.LOGIN, attestations=Each("Attestation", **APPROVAL_FIELDS))
        .filter(F.size("attestations") > 0)
        .selectExpr(
            "session_id",
            "logged_at",
            "entry_id",
            "attestations[0].is_identified AS is_identified",
            f"nullif(attestations[0].expires, {NO_EXPIRY}) AS expires",
        )
    )
    columns = ["entry_id", "event_kind", "user_name", "session_id", "logged_at"]
    access_events = entries(
        log.filter(all_not_null("logged_at")), *_DATA_ACCESS_KINDS
    ).select(*columns)
    finding = (
        F.when(F.col("login").isNull(), "no_login")
        .when(~F.col("login.is_identified").eqNullSafe(True), "not_identified")
        .when(F.col("login.expires").isNull(), "undocumented")
        .when(day_of("login.expires") < day_of("logged_at"), "expired")
        .otherwise("documented")
    )
    return as_of_join(access_events, logins, "session_id", "login").select(
        *columns,
        F.col("login.logged_at").alias("login_at"),
        F.col("login.expires").alias("doc_expiration_date"),
        finding.alias("finding"),
    )


def export_provenance(log: DataFrame) -> DataFrame:
    """Return each export with its session's latest cohort count and the datasets fetched since."""
    log = log.filter(all_not_null("logged_at"))
    cohorts = entries(log, Kind.COUNT_COMPLETE, size=Int("Cohort.Count"))
    cohorts = cohorts.select(
        "session_id", "logged_at", "entry_id", "request_id", "size"
    )
    exports = entries(log, Kind.REDCAP_EXPORT, project=Text("Project")).select(
        *_ENTRY_COLUMNS, "project"
    )
    fetches = entries(log, Kind.DATASET_START, dataset=Uuid("DatasetRef")).filter(
        all_not_null("dataset")
    )
    events = exports.unionByName(
        fetches.select(*_ENTRY_COLUMNS, "dataset"), allowMissingColumns=True
    )

    # A fetch between a cohort count and its export maps to that cohort, so no range join is needed.
    events = as_of_join(events, cohorts, "session_id", "cohort")
    events = events.withColumn("cohort_id", F.col("cohort.entry_id"))
    cohort_datasets = (
        events.filter(all_not_null("dataset", "cohort_id"))
        .groupBy("cohort_id", "dataset")
        .agg(F.min("logged_at").alias("fetched_at"))
        .groupBy("cohort_id")
        # The array size is bounded by the number of datasets that the service offers.
        .agg(
            F.sort_array(F.collect_list(F.struct("dataset", "fetched_at"))).alias(
                "fetched"
            )
        )
    )
    prior_fetches = F.filter(
        "fetched", lambda fetch: fetch["fetched_at"] <= F.col("logged_at")
    )
    exports = events.filter(F.col("dataset").isNull())
    return skew_join(exports, cohort_datasets, "cohort_id", "left").select(
        *_ENTRY_COLUMNS,
        "project",
        F.col("cohort.request_id").alias("cohort_request_id"),
        F.col("cohort.size").alias("cohort_size"),
        F.coalesce(prior_fetches["dataset"], F.array()).alias("dataset_refs"),
    )


def small_cohort_differences(log: DataFrame, max_difference: int = 9) -> DataFrame:
    """Find consecutive counts in a session whose small difference could re-identify patients."""
    counts = (
        entries(log, Kind.COUNT_COMPLETE, patient_count=Int("Cohort.Count"))
        .filter(all_not_null("session_id", "logged_at", "patient_count"))
        .select(*_ENTRY_COLUMNS, "request_id", "patient_count")
    )
    lagged_counts = with_running_values(
        counts,
        ["session_id"],
        ["logged_at", "entry_id"],
        previous={"before": F.struct("request_id", "patient_count")},
    )
    difference = F.col("patient_count").cast("bigint") - F.col("before.patient_count")
    return lagged_counts.filter(F.abs(difference).between(1, max_difference)).select(
        *_ENTRY_COLUMNS,
        "request_id",
        F.col("before.request_id").alias("previous_request_id"),
        "patient_count",
        F.col("before.patient_count").alias("previous_count"),
        difference.cast("int").alias("difference"),
    )


def detect_volume_outliers(
    log: DataFrame, window_days: int = 28, min_days: int = 3, factor: int = 5
) -> DataFrame:
    """Compare the records each user fetched per day with their rolling baseline.

    The baseline is the mean over the days with a fetch in the preceding ``window_days``. A day is
    an outlier if it exceeds ``factor`` times a baseline covering at least ``min_days`` such days.
    Each request is counted once.
    """
    daily_totals = (
        entries(log, Kind.DATASET_COMPLETE, records=Int("Records"))
        .filter(all_not_null("user_name", "request_id", "logged_at", "records"))
        .groupBy("request_id")
        .agg(earliest_entry("user_name", "records").alias("first"))
        .groupBy("first.user_name", day_of("first.logged_at").alias("log_date"))
        .agg(F.sum("first.records").alias("records"))
    )
    # A user has at most one row per day here, so partitions are small enough for a plain window.
    baseline_window = (
        Window.partitionBy("user_name")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-window_days, -1)
    )
    baseline_days = F.count("*").over(baseline_window)
    baseline_total = F.sum("records").over(baseline_window)
    return daily_totals.withColumns(
        {
            "baseline_days": baseline_days.cast("int"),
            "baseline_mean": F.try_divide(baseline_total, baseline_days),
            "is_outlier": (baseline_days >= min_days)
            & (F.col("records") * baseline_days > factor * baseline_total),
        }
    )
