"""Column lineage from logged SQL: the warehouse columns each user has read or filtered on.

Statements are normalized to a query shape by stripping comments and literals. Column usages are
extracted once per distinct shape and then joined back to the requests.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.audit.sql_scopes import column_uses, without_block_comments
from logloom.functions.aggregates import time_span
from logloom.functions.text import squeeze
from logloom.operators.joins import skew_join
from logloom.plans.statements import extract_statements
from logloom.sources.scratch import write_scratch

_QUOTED_NAME = r'\[(?:[^\]]++|\]\])*+\]|"[^"]*+"'
# Matched in one pass, as each may contain the others' delimiters. Only groups 1 and 2 are kept.
_NAME_LITERAL_OR_COMMENT = (
    rf"(?s)({_QUOTED_NAME})|(?:\bn)?(')(?:[^']++|'')*+'?|--[^\n]*|/\*.*?\*/"
)
_NESTED_COMMENT = r"/\*(?:[^*/]++|\*(?!/)|/(?!\*))*+/\*"
_NEXT_NUMBER_PATTERN = (
    rf"\G((?:{_QUOTED_NAME}|[\p{{L}}_@#][\p{{L}}\w]*+|\D)*+)\d[\w.]*+"
)
_COLUMN_USAGE_SCHEMA = "array<struct<table_name: string, column_name: string, certain: boolean, usage: string>>"


def _normalize_sql(statement: Column) -> Column:
    stripped_sql = F.regexp_replace(
        F.lower(statement), _NAME_LITERAL_OR_COMMENT, "$1$2 "
    )
    return squeeze(F.regexp_replace(stripped_sql, _NEXT_NUMBER_PATTERN, "$1'"))


def _extract_column_usages(shape: Column, is_raw_sql: Column) -> Column:
    @F.pandas_udf("string")
    def strip_block_comments(statements: pd.Series) -> pd.Series:
        return statements.map(without_block_comments, na_action="ignore")

    @F.pandas_udf(_COLUMN_USAGE_SCHEMA)
    def parse_usages(shapes: pd.Series) -> pd.Series:
        return shapes.map(lambda sql: sorted(column_uses(sql)))

    return parse_usages(
        F.coalesce(
            _normalize_sql(strip_block_comments(F.when(is_raw_sql, shape))), shape
        )
    )


def build_column_lineage(log: DataFrame) -> DataFrame:
    """Return the request count and time range per user, warehouse column and usage type.

    Columns are resolved through CTEs, derived tables and correlated subqueries. The column ``*``
    represents all columns of a table. An unqualified column in a multi-table query block is
    attributed to every table, since over-reporting is safer for an audit; ``certain`` is false for
    rows based only on such ambiguous references.
    """
    # The regex cannot find the end of a nested comment, so those statements are normalized later.
    statement = F.col("statement")
    has_nested_comment = statement.rlike(_NESTED_COMMENT)
    shape = F.when(has_nested_comment, statement).otherwise(_normalize_sql(statement))
    executions = extract_statements(log).withColumns(
        {"shape": shape, "is_whole": has_nested_comment}
    )
    executions, _ = write_scratch(executions.drop("family", "statement"))

    shape_id = F.struct(F.unhex(F.md5("shape")), "is_whole").alias("shape_id")
    shapes = executions.select("shape", "is_whole").distinct()
    usages = shapes.select(
        shape_id,
        _extract_column_usages(F.col("shape"), F.col("is_whole")).alias("uses"),
    )
    return (
        skew_join(executions.select("*", shape_id), usages, "shape_id")
        .select("user_name", "request_id", "logged_at", F.inline("uses"))
        .groupBy("user_name", "table_name", "column_name", "usage")
        .agg(
            F.bool_or("certain").alias("certain"),
            F.count_distinct("request_id").alias("requests"),
            *time_span("first_used_at", "last_used_at"),
        )
    )
