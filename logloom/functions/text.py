"""String expressions. *Whitespace* means space, tab, CR and LF throughout the library."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"
WHITE_SPACE_PATTERN = r"[ \t\r\n]"
UUID_PATTERN = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE_PATTERN}+", " "))


def blank_to_null(text: Column) -> Column:
    """Return null if the text is empty or only Unicode whitespace, else the text unchanged."""
    return F.when(text.rlike(r"\P{IsWhite_Space}"), text)


def sql_string(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal, also preventing ``${...}`` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def to_sql_list(values: Iterable[str]) -> str:
    """Format the values as comma-separated SQL string literals."""
    return ", ".join(map(sql_string, values))


def sql_identifier(name: str) -> str:
    """Quote a single identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_table_name(name: str) -> str:
    """Quote a table name, optionally database-qualified, for Spark SQL."""
    return ".".join(map(sql_identifier, name.split(".")))
