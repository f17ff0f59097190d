"""Low-level SQL builders for parsed JSON, used by the typed fields in ``functions.json``.

Every path lookup in a VARIANT searches its keys again. To avoid this, a parsed document is cast
once to nested structs and arrays holding only the required paths, with small VARIANTs as leaves.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from types import EllipsisType

from logloom.functions.text import sql_identifier, sql_string

# A step is an object key, an array index or the wildcard ``...``, which selects every element.
# Only the wildcard treats a single object as a one-element array.
PathStep = str | int | EllipsisType
Path = tuple[PathStep, ...]

_PATH_STEP_PATTERN = re.compile(
    r"\[(?P<position>\d+)\]|\['(?P<quoted>[^']*)'\]|\.?(?P<key>[^.\[\]]+)"
)

# Matches from the end of the previous match to the next number (group 2), skipping strings.
_NEXT_NUMBER_PATTERN = r'\G((?:"[^"\\]*(?:\\.[^"\\]*)*+"|[^"\d-]+)*+)([\d-][\d.eE+-]*)'

# Distinguishes wrapped numbers from real strings: an arbitrary tag between Unicode noncharacters.
_NUMBER_SENTINEL = "\ufdd0n7Qx2kVb9\ufdef"

_NEGATIVE_ZERO = r"-0\s*[,}\]]"


def parse_path(path: str) -> Path:
    """Parse a path such as ``Parameters[1].Value`` or ``['key.with.dots']`` into steps."""
    if _PATH_STEP_PATTERN.sub("", path):
        raise ValueError(f"{path!r} is not a JSON path")
    matches = _PATH_STEP_PATTERN.finditer(path)
    return tuple(
        int(m["position"]) if m["position"] else m[m.lastgroup] for m in matches
    )


def wrap_numbers(json_expr: str) -> str:
    """Build SQL that preserves each number in valid JSON verbatim as a sentinel-prefixed string."""
    replacement = sql_string(f'$1"{_NUMBER_SENTINEL}$2"')
    return f"regexp_replace({json_expr}, {sql_string(_NEXT_NUMBER_PATTERN)}, {replacement})"


def unwrap_numbers(json_expr: str) -> str:
    """Build SQL that reverses ``wrap_numbers``."""
    pattern = sql_string(f'"{_NUMBER_SENTINEL}([-+.eE0-9]+)"')
    return f"regexp_replace({json_expr}, {pattern}, '$1')"


def _variant_get_sql(variant: str, path: str, sql_type: str) -> str:
    return f"try_variant_get({variant}, {sql_string(path)}, {sql_string(sql_type)})"


@dataclass(frozen=True)
class Layout:
    """The nested schema that holds the values at ``paths``."""

    paths: tuple[Path, ...] = ()

    @property
    def steps(self) -> list[PathStep]:
        """The distinct first steps. Empty, leaving a VARIANT, if no single type fits them all."""
        steps = list(dict.fromkeys(path[0] for path in self.paths if path))
        has_conflict = len(set(map(type, steps))) > 1 or len(
            {str(s).lower() for s in steps}
        ) < len(steps)
        return [] if has_conflict or () in self.paths else steps

    def below(self, step: PathStep) -> "Layout":
        """Return the child layout at ``step``. All elements of an array share one layout."""
        is_key = isinstance(step, str)
        return Layout(
            tuple(path[1:] for path in self.paths if not is_key or path[0] == step)
        )

    @property
    def has_lists(self) -> bool:
        return any(step is ... or self.below(step).has_lists for step in self.steps)

    @property
    def sql_type(self) -> str:
        if not self.steps:
            return "variant"
        if not isinstance(self.steps[0], str):
            return f"array<{self.below(...).sql_type}>"
        members = (
            f"{sql_identifier(key)}: {self.below(key).sql_type}" for key in self.steps
        )
        return f"struct<{', '.join(members)}>"

    def unpack(self, variant: str, path: str = "$") -> str:
        """Build SQL that converts a VARIANT to this schema.

        Slower than a cast, but preserves single objects where an array is expected.
        """
        if not self.has_lists:
            return _variant_get_sql(variant, path, self.sql_type)
        is_object = f"isnotnull({_variant_get_sql(variant, path, 'struct<>')})"
        if isinstance(self.steps[0], str):
            members = (
                f"{sql_string(key)}, "
                + self.below(key).unpack(variant, f"{path}['{key}']")
                for key in self.steps
            )
            return f"if({is_object}, named_struct({', '.join(members)}), NULL)"
        array_sql = _variant_get_sql(variant, path, "array<variant>")
        if self.steps == [...]:
            array_sql = f"if({is_object}, array({_variant_get_sql(variant, path, 'variant')}), {array_sql})"
        return f"transform({array_sql}, part -> {self.below(...).unpack('part')})"

    def unpack_once(self, expression: str) -> str:
        """Like ``unpack``, but evaluate an expensive VARIANT expression only once."""
        if not self.has_lists:
            return self.unpack(expression)
        return f"transform(array({expression}), whole -> {self.unpack('whole')})[0]"


@dataclass(frozen=True)
class Value:
    """A JSON value's SQL expression and its layout, which defaults to a plain VARIANT."""

    sql: str
    layout: Layout = Layout()

    def at(self, path: Iterable[str | int]) -> "Value":
        """Return the value at ``path``, which evaluates to null if the path is missing."""
        value = self
        for step in path:
            value = value.unpacked([(step,)])
            if isinstance(step, str):
                value = Value(
                    f"{value.sql}.{sql_identifier(step)}", value.layout.below(step)
                )
            else:
                value = Value(f"get({value.sql}, {step})", value.layout.below(step))
        return value

    def unpacked(self, paths: Iterable[Path]) -> "Value":
        """Return this value, unpacked along ``paths`` if it is still a VARIANT."""
        if self.layout.steps:
            return self
        layout = Layout(tuple(paths))
        return Value(layout.unpack(self.sql), layout)

    @property
    def lacks_a_list(self) -> str:
        """SQL predicate for whether an expected array is null, as after casting a single object."""
        steps, layout = self.layout.steps, self.layout
        if isinstance(steps[0], str):
            members_with_arrays = (
                self.at([key]) for key in steps if layout.below(key).has_lists
            )
            return " OR ".join(member.lacks_a_list for member in members_with_arrays)
        element = Value("part", layout.below(...))
        nested_check = (
            f"exists({self.sql}, part -> {element.lacks_a_list})"
            if element.layout.has_lists
            else ""
        )
        return " OR ".join(filter(None, [f"{self.sql} IS NULL", nested_check]))

    def cast(self, sql_type: str) -> str:
        return _variant_get_sql(self.sql, "$", sql_type)

    @property
    def string(self) -> str:
        """SQL for the value as a string: plain text for scalars, JSON otherwise."""
        return f"replace({self.cast('string')}, '{_NUMBER_SENTINEL}')"

    def matched(self, pattern: str, group: int = 0) -> str:
        """Build SQL that extracts a regex group from the value, or an empty string on no match."""
        return f"regexp_extract({self.string}, {sql_string(pattern)}, {group})"

    @property
    def is_object(self) -> str:
        return f"isnotnull({self.sql if self.layout.steps else self.cast('struct<>')})"

    @property
    def is_array(self) -> str:
        return f"isnotnull({self.cast('array<struct<>>')})"

    @property
    def is_wrapped_number(self) -> str:
        return f"startswith({self.cast('string')}, '{_NUMBER_SENTINEL}')"

    @property
    def is_fractional(self) -> str:
        """SQL predicate for a number written with a fraction or exponent (DECIMAL or DOUBLE)."""
        return f"startswith(schema_of_variant({self.sql}), 'D')"

    def may_be_respelled(self, raw_json: str) -> str:
        """Return a SQL predicate for whether parsing may have changed this number's formatting.

        This happens when ``raw_json`` writes it with an exponent, with trailing zeros or as -0.
        """
        is_plain_decimal = (
            f"schema_of_variant({self.sql}) != 'DOUBLE' AND {self.string} RLIKE '[.][0-9]+$'"
            f" AND NOT contains({raw_json}, {self.string} || '0')"
        )
        may_be_negative_zero = f"{self.cast('string')} <=> '0' AND {raw_json} RLIKE {sql_string(_NEGATIVE_ZERO)}"
        return f"if({self.is_fractional}, NOT ({is_plain_decimal}), {may_be_negative_zero})"
