"""Select the files to load, using only the folder listings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_SUFFIX = ".log"
LOAD = "load"


def _flag_listed_files(
    files: DataFrame, listing: DataFrame | None, flag_col: str
) -> DataFrame:
    if listing is None:
        return files.withColumn(flag_col, F.lit(False))
    return files.join(
        listing.select("file_name", F.lit(True).alias(flag_col)), "file_name", "left"
    )


def with_load_decision(
    files: DataFrame,
    archived: DataFrame,
    today: date | None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a ``decision`` column to a listing: ``load``, or the first applicable skip reason.

    Files with the date of ``today`` in their name are still being written; pass None to include
    them anyway. For a remote listing, ``source`` lists the local files, which take precedence.
    """
    name = F.col("file_name")
    decision = (
        F.when(F.col("is_archived"), "archived")
        .when(F.col("is_local"), "in_source")
        .when(~name.endswith(LOG_SUFFIX), "not_log")
        .when(
            name.contains(f"{today:%Y%m%d}") if today else F.lit(False), "current_day"
        )
        .otherwise(LOAD)
    )
    flagged = _flag_listed_files(
        _flag_listed_files(files, archived, "is_archived"), source, "is_local"
    )
    return flagged.select(*files.columns, decision.alias("decision"))


def filter_files_to_load(decisions: DataFrame) -> DataFrame:
    """Return the files whose decision is ``load``."""
    return decisions.filter(F.col("decision") == LOAD).drop("decision")


def get_latest_file(files: DataFrame) -> DataFrame:
    """Return the file whose name sorts last. Names are date-prefixed, so it is the latest."""
    return files.orderBy(F.desc("file_name")).limit(1)


def plan_selection(
    source: DataFrame, remote: DataFrame, archived: DataFrame, today: date | None
) -> DataFrame:
    """Dry run: return each file's folder and decision, flagging the latest remote file to load."""
    local_plan = with_load_decision(source, archived, today).withColumn(
        "folder", F.lit("source")
    )
    remote_plan = with_load_decision(remote, archived, today, source).withColumn(
        "folder", F.lit("remote")
    )
    remote_plan = _flag_listed_files(
        remote_plan, get_latest_file(filter_files_to_load(remote_plan)), "is_latest"
    )
    plan = local_plan.unionByName(remote_plan, allowMissingColumns=True).fillna(
        {"is_latest": False}
    )
    return plan.select("folder", "file_name", "decision", "is_latest")
