"""Extract and normalise the SQL statements that the service sent to its warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import Each, Text
from logloom.functions.text import squeeze
from logloom.messages import QUERY_FAMILIES, Kind
from logloom.plans.entries import entries, is_kind

# A doubled quote is an escaped quote, so adjacent quoted strings form one literal.
_QUOTED_LITERAL = r"'[^']*'(?:'[^']*')*+"
_NUMBER = r"\d(?<!\w\d)\d*(?:\.\d+)?"


def extract_statements(log: DataFrame) -> DataFrame:
    """Return one row per entry and logged ``statement``, with the request's ``family``."""
    details = entries(
        log,
        *(family.detail for family in QUERY_FAMILIES),
        count_sql=Text("Sql"),
        contexts=Each("Context", sql=Text("CompiledQuery")),
    )
    statements = F.when(is_kind(Kind.COUNT_SQL), F.array("count_sql")).otherwise(
        F.col("contexts.sql")
    )
    family_name = F.coalesce(
        *(F.when(is_kind(family.detail), family.name) for family in QUERY_FAMILIES)
    )
    return details.select(
        family_name.alias("family"),
        "request_id",
        "user_name",
        "logged_at",
        F.explode(statements).alias("statement"),
    ).filter(F.col("statement").isNotNull())


def mask_quoted_literals(statement: Column | str) -> Column:
    """Replace each complete single-quoted literal with ``?``."""
    return F.regexp_replace(statement, _QUOTED_LITERAL, "?")


def normalise_statement(statement: Column | str) -> Column:
    """Collapse the statement to one line and replace quoted and numeric literals with ``?``."""
    return squeeze(F.regexp_replace(mask_quoted_literals(statement), _NUMBER, "?"))
