"""Reference DuckDB SQL that defines the expected output of each job for the tests.

A job's query is stored next to its code, in ``sql/<job name>.sql``. It is deliberately naive,
using self-joins and full window functions, and shares no code with the job. It may use:

* the tables defined in ``common.sql``;
* ``json_text(doc, 'Path')`` and the other JSON macros below;
* ``include('<package>/<job name>')`` to inline another job's query.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_LIBRARY_ROOT = Path(__file__).parent.parent

_JSON_TEXT_SQL = "if(json_type(@) IN ('OBJECT', 'ARRAY'), NULL, json_extract_string(@))"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"^(\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,7}})?)(Z|[+-]{_HOUR_MINUTE_PATTERN})?$"

# SQL template for each macro; @ is a placeholder for the document and path arguments.
_JSON_MACROS = {
    "text": _JSON_TEXT_SQL,
    "int": f"try_cast(regexp_extract({_JSON_TEXT_SQL}, '^-?[0-9]+$') AS INTEGER)",
    "flag": f"if({_JSON_TEXT_SQL} IN ('true', '1', 'false', '0'), {_JSON_TEXT_SQL} IN ('true', '1'), NULL)",
    "uuid": f"nullif(regexp_extract(lower({_JSON_TEXT_SQL}),"
    " '^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$'), '')",
    "time": f"try_cast(left(regexp_extract({_JSON_TEXT_SQL}, '{_TIMESTAMP_PATTERN}', 1), 26) AS TIMESTAMP)",
    "list": "CASE json_type(@) WHEN 'OBJECT' THEN [json_extract(@)]"
    " WHEN 'ARRAY' THEN json_extract(json_extract(@), '$[*]') ELSE [] END",
    "size": "CASE json_type(@) WHEN 'OBJECT' THEN len(json_keys(@))::INTEGER"
    " WHEN 'ARRAY' THEN json_array_length(@)::INTEGER END",
}


def get_expected_sql(job: Callable) -> str | None:
    """Return the standalone reference query for ``job``, or None if it has no fixed result."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return build_standalone_sql(path.read_text()) if path.exists() else None


def build_standalone_sql(query: str) -> str:
    """Prepend the common tables to the query and expand its JSON macros and includes."""
    common_sql = (_LIBRARY_ROOT / "crosscheck" / "common.sql").read_text()
    return _expand_macros(f"{common_sql}SELECT * FROM (\n{query})")


def _expand_macros(sql: str) -> str:
    def expand_include(match: re.Match) -> str:
        return f"(\n{(_LIBRARY_ROOT / match[1] / 'sql' / match[2]).with_suffix('.sql').read_text()})"

    def expand_json_macro(match: re.Match) -> str:
        path = f"$.{match[3]}" if match[3] else "$"
        return _JSON_MACROS[match[1]].replace("@", f"{match[2]}, '{path}'")

    sql = re.sub(r"include\('(\w+)/(\w+)'\)", expand_include, sql)
    return re.sub(
        rf"json_({'|'.join(_JSON_MACROS)})\(([\w.]+), '([^']*)'\)",
        expand_json_macro,
        sql,
    )
