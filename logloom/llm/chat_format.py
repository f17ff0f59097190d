"""Formatting conversations for training: checked turn order, marked turns and a loss mask.

Everything here is made of built-in expressions, so no row leaves the JVM.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.frames import broadcast_if, sanitize_text
from logloom.operators.ordered import with_running_values, get_rows_per_slice
from logloom.sources.scratch import write_scratch

# The state before a conversation's first turn.
START_STATE = None

_TURN_ORDER = ["unnumbered", "turn", "role", "tie"]
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Role:
    """The states that may precede a role, whether it may end a conversation, and if it is learned.

    Together the roles form a finite-state machine, whose state is the role that spoke last.
    """

    follows: tuple[str | None, ...]
    may_end: bool = False
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as ``before_role``, its role, ``after_role``, its text and ``after_text``.

    ``begin`` opens a conversation. These markers and the ``reserved`` strings are the control
    strings, which no role or text may spell. With ``loss_on_end``, the marker after a learned text
    is learned too.
    """

    roles: Mapping[str, Role]
    begin: str
    before_role: str
    after_role: str
    after_text: str
    reserved: tuple[str, ...] = ()
    loss_on_end: bool = False

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two visible characters and no backslash"
            )
        for marker in (self.after_role, self.after_text):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so it could not be found again"
                )

    @property
    def control_strings(self) -> list[str]:
        markers = [self.before_role, self.after_role, self.after_text, *self.reserved]
        return [marker.strip() for marker in [*markers, *filter(None, [self.begin])]]

    def escape(self, text: Column) -> Column:
        """Break each control string by a backslash after its first character.

        One that is broken already gets a further backslash, which makes this reversible. All other
        backslashes stay as they are, so code and formulas are not disturbed.
        """
        return F.regexp_replace(text, self._first_characters(), "$0\\\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"({self._first_characters()})\\\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The (role, text) turns of a formatted conversation, exactly as they were given."""

        def parse(turn: Column) -> Column:
            parts = F.split(
                _strip_prefix(turn, self.before_role), re.escape(self.after_role), 2
            )
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.split(
            _strip_prefix(formatted, self.begin), re.escape(self.after_text)
        )
        return F.transform(F.array_remove(turns, ""), parse)

    def _first_characters(self) -> str:
        def first_character(control: str) -> str:
            rest = "".join(rf"\\*+{re.escape(character)}" for character in control[1:])
            return f"{re.escape(control[0])}(?={rest})"

        return "|".join(map(first_character, self.control_strings))


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role(follows=(START_STATE,)),
        "user": Role(follows=(START_STATE, "system", "assistant")),
        "assistant": Role(follows=("user", "tool"), may_end=True, loss=True),
        "tool": Role(follows=("assistant", "tool")),
    },
    begin="<s>",
    before_role="<|",
    after_role="|>\n",
    after_text="</s>\n",
    reserved=("[INST]", "[/INST]"),
)


def format_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Three segments per row of (conv_id, turn, role, text): its header, its text and its end.

    The columns are conv_id, position (of the turn, from 1), part (0 to 2), role, segment, loss,
    and ``accepted``: whether the template's machine allows the role in the state before it. After
    a turn that it does not allow, the machine goes on from that turn's role. No turn is dropped.

    Turns are ordered by turn, null last, and ties by role, the text's beginning and its hash.
    Repeated rows are repeated turns. A null text or role is empty, and a role that the template
    lacks is written out, not accepted and not learned. Rows with a null conv_id form one
    conversation. Other columns are ignored, and an empty table gives an empty one. A conversation
    of any length is spread over many tasks.
    """
    ordinary, long = (
        _build_segments(walked, template) for walked in _compute_turn_states(turns)
    )
    return ordinary.unionByName(long)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """The rows that ``assemble`` makes of ``format_segments``, with the same rules for odd input.

    This is the cheaper way to them: an ordinary conversation is assembled in the task that walked
    it, so its texts are shuffled once.
    """
    ordinary, long = (
        assemble_conversations(_build_segments(walked, template), template)
        for walked in _compute_turn_states(turns)
    )
    return ordinary.unionByName(long)


def assemble_conversations(
    segments: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Per conv_id: the ``formatted`` text, its (segment, loss) ``segments``, and ``valid``.

    A conversation is valid if the machine accepted every turn and stopped in a state that may end.
    A whole conversation becomes one value here; use the segments for any that cannot be.
    """
    ends = [name for name, rule in template.roles.items() if rule.may_end]
    segment = F.struct("position", "part", "segment", "loss")
    conversations = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(segment)).alias("segments"),
        (F.bool_and("accepted") & F.max_by("role", "position").isin(ends)).alias(
            "valid"
        ),
    )
    return conversations.select(
        "conv_id",
        F.array_join("segments.segment", "").alias("formatted"),
        F.arrays_zip("segments.segment", "segments.loss").alias("segments"),
        "valid",
    )


def _compute_turn_states(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns of ordinary and of long conversations, with ``position`` and the ``state`` before.

    A conversation is long if it does not fit one slice. Only those pay for being split.
    """
    sizes = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids, found = write_scratch(
        sizes.filter(F.col("count") > get_rows_per_slice(turns.sparkSession))
    )
    long_ids = broadcast_if(found["rows"] <= _MAX_BROADCAST_IDS, long_ids)
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    rows = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )

    in_order = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    position = F.row_number().over(in_order)
    state = F.lag("role").over(in_order)
    # The sort keys are added after the shuffle, which they would enlarge.
    ordinary = _with_sort_keys(
        rows.join(long_ids, is_long, "anti").repartition("conv_id")
    )
    long = with_running_values(
        _with_sort_keys(rows.join(long_ids, is_long, "semi")),
        ["conv_id"],
        _TURN_ORDER,
        sums={"position": F.lit(1)},
        previous={"state": F.col("role")},
    )
    return (
        ordinary.withColumns({"position": position.cast("long"), "state": state}),
        long,
    )


def _with_sort_keys(rows: DataFrame) -> DataFrame:
    """Add the derived sort keys. A sample of them is broadcast, so none holds a whole text."""
    tie = F.struct(F.left("text", F.lit(40)), F.xxhash64("text"))
    return rows.withColumns({"unnumbered": F.isnull("turn"), "tie": tie})


def _build_segments(walked: DataFrame, template: ChatTemplate) -> DataFrame:
    """Take the machine's step for each turn, and emit the turn's three segments."""
    role = F.col("role")
    accepted = F.lit(False)
    for name, rule in template.roles.items():
        for state in rule.follows:
            accepted |= F.col("state").eqNullSafe(state) & (role == name)
    learned = role.isin([name for name, rule in template.roles.items() if rule.loss])
    opening = F.when(F.col("position") == 1, template.begin).otherwise("")
    header = [
        F.lit(template.before_role),
        template.escape(role),
        F.lit(template.after_role),
    ]
    parts = [
        (F.concat(opening, *header), F.lit(False)),
        (template.escape(F.col("text")), learned),
        (F.lit(template.after_text), learned & template.loss_on_end),
    ]
    segments = [
        F.struct(text.alias("segment"), loss.alias("loss")) for text, loss in parts
    ]
    return walked.select(
        "conv_id",
        "position",
        F.posexplode(F.array(*segments)),
        "role",
        accepted.alias("accepted"),
    ).select(
        "conv_id", "position", F.col("pos").alias("part"), "role", "col.*", "accepted"
    )


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))
