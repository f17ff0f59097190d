"""Session funnel and action transition analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import epoch_micros
from logloom.messages import ACTION_KINDS, Kind
from logloom.operators.joins import skew_join
from logloom.operators.ordered import with_running_values
from logloom.plans.entries import entries, all_not_null

FUNNEL = (
    Kind.LOGIN,
    Kind.HINTS_SEARCH,
    Kind.COUNT_START,
    Kind.DATASET_START,
    Kind.REDCAP_EXPORT,
)


def session_funnel(log: DataFrame, stages: Sequence[Kind] = FUNNEL) -> DataFrame:
    """Count the sessions that reach each stage, with the mean time since the first stage.

    A session reaches a stage at its earliest matching entry after reaching the previous stage.
    Each step joins one row per session to that stage's entries, so the join cannot fan out.
    """
    log = log.filter(all_not_null("session_id", "logged_at"))
    stage_sessions = (
        entries(log, stages[0])
        .groupBy("session_id")
        .agg(
            F.min("logged_at").alias("entered_at"),
            F.min("logged_at").alias("reached_at"),
        )
    )
    first_stage_count = stage_sessions.select(F.count("*")).scalar()
    funnel_df = stage_sessions.withColumn("stage_no", F.lit(1))
    for stage_no, kind in enumerate(stages[1:], start=2):
        stage_sessions = (
            skew_join(entries(log, kind), stage_sessions, "session_id")
            .filter(F.col("logged_at") > F.col("reached_at"))
            .groupBy("session_id", "entered_at")
            .agg(F.min("logged_at").alias("reached_at"))
        )
        funnel_df = funnel_df.unionByName(
            stage_sessions.withColumn("stage_no", F.lit(stage_no))
        )

    elapsed_micros = epoch_micros(F.col("reached_at")) - epoch_micros(
        F.col("entered_at")
    )
    stage_stats = funnel_df.groupBy("stage_no").agg(
        F.count("*").alias("sessions"),
        (F.avg(elapsed_micros) / 1e6).alias("mean_seconds"),
    )
    stage_names = log.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(stages)))
    )
    return (
        stage_names.selectExpr("pos + 1 AS stage_no", "col AS event_kind")
        .join(stage_stats, "stage_no", "left")
        .fillna({"sessions": 0})
        .withColumn("share_of_first", F.try_divide("sessions", first_stage_count))
        .select("stage_no", "event_kind", "sessions", "share_of_first", "mean_seconds")
    )


def action_transitions(log: DataFrame) -> DataFrame:
    """Count transitions between action kinds within sessions, including ``begin`` and ``end``."""
    actions = entries(
        log.filter(all_not_null("session_id", "logged_at")), *ACTION_KINDS
    )
    # distinct() deduplicates the actions and leaves one end marker per session.
    steps = actions.selectExpr(
        "session_id",
        "stack(2, false, logged_at, event_kind, true, NULL, 'end') AS (last, at, kind)",
    ).distinct()
    steps_with_previous = with_running_values(
        steps,
        ["session_id"],
        ["last", "at", "kind"],
        previous={"before": F.col("kind")},
    )
    transition_counts = steps_with_previous.groupBy(
        F.coalesce("before", F.lit("begin")).alias("from_kind"),
        F.col("kind").alias("to_kind"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("session_id").alias("sessions"),
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_kind"))
    return transition_counts.withColumn(
        "probability", F.col("transitions") / total_outgoing
    )
