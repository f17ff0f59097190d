"""Declarative extraction of typed fields from JSON strings.

A field specifies a path, such as ``Cohort.Count`` or ``Parameters[1].Value``, and how to convert
the value at that path::

    with_json_fields(log_df, "properties_json", {"patients": Int("Cohort.Count")})

Keys are case-sensitive and array indexes are zero-based. Missing values and type mismatches return
null. A string is *readable* if it is exactly one valid JSON object; otherwise all its paths are
treated as missing. The same applies beyond the fixed limits of Spark's parser: 1,000 nesting
levels, 20 million characters per string, 50,000 per key or 1,000 per number. Each string is parsed
once, regardless of how many fields are extracted.

``from_json`` is not suitable here: it cannot distinguish an object from a string that looks like
one, and it rejects a single object where an array is declared. Fields use Spark's VARIANT instead.
They compile to Spark SQL, so the same declaration works for both DataFrames and stored views.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame

from logloom.functions.text import UUID_PATTERN, sql_identifier, sql_string
from logloom.functions.times import TIME_PATTERN
from logloom.functions.variants import (
    Layout,
    Path,
    Value,
    parse_path,
    unwrap_numbers,
    wrap_numbers,
)
from logloom.session import configure

_PLACEHOLDER_KEY = "_"

# Path at which ``_build_parse_sql`` stores the checksum of the input.
_CHECKSUM_PATH = (1, _PLACEHOLDER_KEY)


class Field(ABC):
    """Base class for extracting the value at a JSON path. An empty path is the value itself."""

    def __init__(self, path: str = ""):
        self.path = path
        self.steps = parse_path(path)

    def sql(self, parent: Value) -> str:
        """Return the SQL expression that extracts this field from ``parent``."""
        return self._read(parent.at(self.steps))

    def paths(self) -> list[Path]:
        """Return the paths that must be unpacked from the parent value."""
        return [self.steps]

    def spelling_test(self, parent: Value, raw_json: str) -> str | None:
        """Return a SQL predicate for whether number formatting may differ from ``raw_json``."""
        return None

    @abstractmethod
    def _read(self, value: Value) -> str: ...


class Text(Field):
    """An unescaped string, or a number or boolean as written. Null for objects and arrays."""

    def _read(self, value: Value) -> str:
        return f"if({value.is_object} OR {value.is_array}, NULL, {value.string})"

    def spelling_test(self, parent: Value, raw_json: str) -> str:
        return parent.at(self.steps).may_be_respelled(raw_json)


class TextBefore(Field):
    """The substring before the first ``delimiter``, trimmed of spaces. Null if not found."""

    def __init__(self, path: str, delimiter: str):
        super().__init__(path)
        self.phrase = delimiter

    def _read(self, value: Value) -> str:
        text = Text().sql(value)
        delimiter = sql_string(self.phrase)
        return f"if(contains({text}, {delimiter}), trim(substring_index({text}, {delimiter}, 1)), NULL)"


class StartsWith(Field):
    """Whether the value's text starts with ``prefix``. Never null."""

    def __init__(self, path: str, prefix: str):
        super().__init__(path)
        self.prefix = prefix

    def _read(self, value: Value) -> str:
        return f"(startswith({Text().sql(value)}, {sql_string(self.prefix)}) IS TRUE)"


class HasText(Field):
    """Whether ``Text`` returns a non-null value at this path."""

    def _read(self, value: Value) -> str:
        return f"isnotnull({Text().sql(value)})"


class Int(Field):
    """A 32-bit integer, from a number or string made of digits and an optional minus sign."""

    def _read(self, value: Value) -> str:
        digits = value.matched(r"\A-?\d+\z")
        return f"if({value.is_fractional}, NULL, try_cast({digits} AS INT))"


class Flag(Field):
    """A boolean parsed from ``true``/``1`` or ``false``/``0``, quoted or unquoted."""

    def _read(self, value: Value) -> str:
        boolean_map = "map('true', true, '1', true, 'false', false, '0', false)"
        return f"if({value.is_fractional}, NULL, {boolean_map}[{value.string}])"


class Uuid(Field):
    """A UUID in 8-4-4-4-12 hex format, normalized to lowercase."""

    def _read(self, value: Value) -> str:
        pattern = sql_string(rf"\A{UUID_PATTERN}\z")
        return f"lower(get(regexp_extract_all({value.string}, {pattern}, 0), 0))"


class Time(Field):
    """An ISO timestamp as wall-clock time, ignoring its offset. Null if it equals ``unset``."""

    def __init__(self, path: str, unset: str | None = None):
        super().__init__(path)
        self.unset = unset

    def _read(self, value: Value) -> str:
        timestamp = f"try_cast({value.matched(TIME_PATTERN, 1)} AS TIMESTAMP_NTZ)"
        if self.unset is None:
            return timestamp
        return f"if({value.string} = {sql_string(self.unset)}, NULL, {timestamp})"


class Json(Field):
    """Any non-null value, serialized as a JSON string."""

    def _read(self, value: Value) -> str:
        return unwrap_numbers(f"nullif(to_json({value.sql}), 'null')")


class Size(Field):
    """The number of elements in an array or keys in an object."""

    def _read(self, value: Value) -> str:
        elements = value.cast("array<struct<>>")
        members = value.cast("map<string, struct<>>")
        return f"coalesce(array_size({elements}), array_size(map_keys({members})))"


class IsObject(Field):
    """Whether the value is an object. With an empty path, whether the input is a valid object."""

    def paths(self) -> list[Path]:
        # Requesting any key casts the value to a struct, which is null for non-objects.
        return [(*self.steps, _PLACEHOLDER_KEY)]

    def _read(self, value: Value) -> str:
        return value.is_object


class JsonType(Field):
    """``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; null if missing."""

    def _read(self, value: Value) -> str:
        scalar_types = (
            "map('STRING', 'string', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number',"
            " 'BOOLEAN', 'boolean', 'VOID', 'null')"
        )
        return (
            f"CASE WHEN {value.is_object} THEN 'object' WHEN {value.is_array} THEN 'array'"
            f" WHEN {value.is_wrapped_number} THEN 'number'"
            f" ELSE {scalar_types}[substring_index(schema_of_variant({value.sql}), '(', 1)] END"
        )


class Struct(Field):
    """A struct of several fields extracted from the same value."""

    def __init__(self, path: str = "", /, **fields: Field):
        super().__init__(path)
        self.fields = fields

    def paths(self) -> list[Path]:
        return [
            self.steps + path
            for field in self.fields.values()
            for path in field.paths()
        ]

    def spelling_test(self, parent: Value, raw_json: str) -> str | None:
        predicates = (
            field.spelling_test(parent.at(self.steps), raw_json)
            for field in self.fields.values()
        )
        return " OR ".join(filter(None, predicates)) or None

    def _read(self, value: Value) -> str:
        members = (
            f"{sql_string(name)}, {field.sql(value)}"
            for name, field in self.fields.items()
        )
        return f"named_struct({', '.join(members)})"


class Case(Struct):
    """One of several fields of the same type, selected by the string in another column."""

    def __init__(self, column: str, fields: Mapping[str, Field]):
        super().__init__(**fields)
        self.column = column

    def _read(self, value: Value) -> str:
        cases = (
            f"WHEN {sql_string(key)} THEN {field.sql(value)}"
            for key, field in self.fields.items()
        )
        return f"CASE {self.column} {' '.join(cases)} END"


class Each(Field):
    """An array with one struct of the given fields per JSON array element. Never null.

    A single object is treated as a one-element array. Other non-arrays return an empty array.
    """

    def __init__(self, path: str = "", /, **fields: Field):
        super().__init__(path)
        self.struct = Struct(**fields)

    def paths(self) -> list[Path]:
        return [(*self.steps, ..., *path) for path in self.struct.paths()]

    def _list_and_part(self, value: Value) -> tuple[str, Value]:
        array_value = value.unpacked((..., *path) for path in self.struct.paths())
        return array_value.sql, Value("part", array_value.layout.below(...))

    def spelling_test(self, parent: Value, raw_json: str) -> str | None:
        array_sql, element = self._list_and_part(parent.at(self.steps))
        predicate = self.struct.spelling_test(element, raw_json)
        return predicate and f"exists({array_sql}, part -> {predicate})"

    def _read(self, value: Value) -> str:
        array_sql, element = self._list_and_part(value)
        return f"coalesce(transform({array_sql}, part -> {self.struct.sql(element)}), array())"


class Members(Field):
    """A map from each key of an object to a struct of the given fields. Null for non-objects.

    ``only`` is a SQL predicate on ``key`` that filters out unneeded members before extraction.
    """

    def __init__(self, path: str = "", /, *, only: str = "true", **fields: Field):
        super().__init__(path)
        self.struct = Struct(**fields)
        self.only = only

    def _members(self, value: Value) -> str:
        return f"map_filter({value.cast('map<string, variant>')}, (key, part) -> {self.only})"

    def spelling_test(self, parent: Value, raw_json: str) -> str | None:
        members = self._members(parent.at(self.steps))
        predicate = self.struct.spelling_test(Value("part"), raw_json)
        return predicate and f"exists(map_values({members}), part -> {predicate})"

    def _read(self, value: Value) -> str:
        struct = self.struct.sql(Value("part"))
        return f"transform_values({self._members(value)}, (key, part) -> {struct})"


class ExtractionPlan:
    """The three SQL steps that extract ``fields`` from the JSON string in ``column``.

    Project ``parsing``, apply each of ``generators``, then project ``select_list``. Each generator
    yields one row and acts as an optimization barrier: unlike a projection, it is never inlined
    into downstream filters and fields, which would parse the JSON again for each of them. The
    ``document`` column is null when the input is not exactly one valid JSON object.
    """

    def __init__(self, column: str, fields: Mapping[str, Field]):
        root_struct = Struct(**fields)
        variant_col = f"_{column}_packed"
        self.document = f"_{column}_document"
        envelope = Value(
            f"_{column}_pair",
            Layout((_CHECKSUM_PATH, *((0, *path) for path in root_struct.paths()))),
        )
        self.parsing = [
            f"{_build_parse_sql(column)} AS {variant_col}",
            f"{Value(variant_col).cast(envelope.layout.sql_type)} AS {envelope.sql}",
        ]
        root = envelope.at([0])
        layout = root.layout
        if layout.has_lists:
            unpacked_sql = f"if({root.lacks_a_list}, {layout.unpack(variant_col, '$[0]')}, {root.sql})"
            root = Value(f"_{column}_root", layout)
            self.parsing.append(f"{unpacked_sql} AS {root.sql}")

        # Parsing normalizes 1.50 to 1.5. Reparse the few rows where this would affect the output.
        document_sql = root.sql
        if needs_reparse := root_struct.spelling_test(root, column):
            reparsed_sql = layout.unpack_once(f"try_parse_json({wrap_numbers(column)})")
            document_sql = f"if({needs_reparse}, {reparsed_sql}, {document_sql})"
        generator_exprs = {
            self.document: f"if({is_valid_json_object(column, envelope)}, {document_sql}, NULL)"
        }

        self.select_list = []
        for index, (name, field) in enumerate(fields.items()):
            sql = field.sql(Value(self.document, layout))
            if isinstance(field, Each | Members):
                temp_col = f"_{column}_field_{index}"
                generator_exprs[temp_col], sql = sql, temp_col
            self.select_list.append(f"{sql} AS {sql_identifier(name)}")
        self.generators = [
            f"explode(array({sql})) AS {name}" for name, sql in generator_exprs.items()
        ]


def _build_parse_sql(column: str) -> str:
    """Build SQL that parses ``column`` in a two-element array, followed by its checksum object.

    Spark's parser stops after one value and ignores trailing content. Finding the checksum in the
    second element confirms that the input is exactly one complete value.
    """
    checksum_suffix = f"""',{{"{_PLACEHOLDER_KEY}":', xxhash64({column}), '}}'"""
    return f"try_parse_json(concat('[', {column}, {checksum_suffix}, ']'))"


def is_valid_json_object(column: str, parsed: Value | None = None) -> str:
    """Return a SQL predicate for whether ``column`` holds exactly one valid JSON object."""
    parsed = parsed or Value(_build_parse_sql(column))
    checksum_matches = (
        f"{parsed.at(_CHECKSUM_PATH).cast('bigint')} = xxhash64({column})"
    )
    return f"({checksum_matches} AND {parsed.at([0]).is_object})"


def with_json_fields(
    df: DataFrame,
    column: str,
    fields: Mapping[str, Field],
    *,
    readable_only: bool = False,
) -> DataFrame:
    """Add one column per field, extracted from the JSON string in ``column``."""
    configure(df.sparkSession)
    plan = ExtractionPlan(column, fields)
    parsed_df = df
    for expr in (*plan.parsing, *plan.generators):
        parsed_df = parsed_df.selectExpr("*", expr)
    if readable_only:
        parsed_df = parsed_df.filter(f"{plan.document} IS NOT NULL")
    return parsed_df.selectExpr(*map(sql_identifier, df.columns), *plan.select_list)
