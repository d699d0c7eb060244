"""Chat formatting with loss masks, using only built-in Spark functions.

A template defines each role's markers and a finite-state machine over roles. The state is the role
of the latest turn; an invalid transition leads to the terminal ``REJECTED`` state.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    floor,
    inline,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from shoptrail.functions.columns import alias_columns
from shoptrail.operators import sequences

START = "<start>"
END = "<end>"
REJECTED = "<rejected>"


@dataclass(frozen=True)
class Role:
    """A role's opening and closing markers, and which parts of its turns count towards the loss."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as opening marker, escaped text and closing marker.

    The parts are separated by spaces. ``transitions`` maps ``START`` and each role to its allowed
    successors, including ``END``. Undeclared roles use the markers of ``other``, with the role name
    and ``divider`` before the text so that formatting is lossless.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, tuple[str, ...]]
    other: Role = Role("[ROLE]", "[/ROLE]")
    divider: str = "[SAYS]"

    def __post_init__(self) -> None:
        markers = self.controls()
        if not all(re.fullmatch(r"[^\s\\]{2,}", marker) for marker in markers):
            raise ValueError(
                "A control string needs two characters, and no space or backslash"
            )
        if any(marker in other for marker, other in permutations(markers, 2)):
            raise ValueError("No control string may contain another")
        roles = [*self.roles.values(), self.other]
        closing_markers = {role.closing for role in roles}
        if len(markers) != len(roles) + len(closing_markers) + 1:
            raise ValueError("Only closings may be shared")
        referenced_states = {
            *self.transitions,
            *chain.from_iterable(self.transitions.values()),
        }
        if not referenced_states <= {*self.roles, START, END}:
            raise ValueError("The transitions name a role that is not declared")

    def controls(self) -> list[str]:
        """Return all distinct control strings: the role markers and the divider."""
        roles = [*self.roles.values(), self.other]
        return sorted(
            {self.divider, *chain(*((role.opening, role.closing) for role in roles))}
        )

    def escape(self, text: Column) -> Column:
        """Double each backslash, and insert one after the first character of each control string."""
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.controls()
        )
        return regexp_replace(text, r"\\|" + "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"\\(\\?)", "$1")

    def allows(self, state: Column, symbol: Column) -> Column:
        """Return whether the transition from ``state`` on ``symbol`` (a role or ``END``) is valid."""
        allowed = lit(False)
        for source, targets in self.transitions.items():
            allowed = allowed | (state == source) & symbol.isin(*targets)
        return allowed


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("<s>", "</s>", loss_on_text=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool", END),
        "tool": ("assistant", "tool"),
    },
)


def format_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Run the state machine over each conversation and emit three segments per turn.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, and ignores other columns. Returns
    ``conv_id``, ``position`` (zero-based turn index), ``part`` (0 opening, 1 text, 2 closing),
    ``segment``, ``loss`` and ``state`` (after the turn). Rejected turns are still formatted. Very
    large conversations are processed in slices to handle skew.

    Null text and roles become empty strings. Rows are ordered by turn (nulls last), then role and
    text. Duplicate rows count as separate turns. Rows with a null id form one conversation. Text is
    never truncated, and empty input yields empty output.
    """
    role = col("role")
    known_roles = list(template.roles)
    normalised = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    is_valid = role.isin(known_roles) & template.allows(
        coalesce("previous", lit(START)), role
    )
    turns_with_state = (
        sequences.SkewAwareWindow.of(
            normalised, ["conv_id"], ["unnumbered", "turn", "role", "text"]
        )
        .before(previous=sequences.last_aggregator(role), position=sequences.count())
        .through(rejected=sequences.max_aggregator(~is_valid))
        .rows
    )

    def get_role_field(field: str) -> Column:
        values = {
            name: getattr(config, field) for name, config in template.roles.items()
        }
        return coalesce(_map_lookup(role, values), lit(getattr(template.other, field)))

    name = when(
        ~role.isin(known_roles),
        concat(template.escape(role), lit(f" {template.divider}")),
    )
    parts = (
        (concat_ws(" ", get_role_field("opening"), name, lit("")), lit(False)),
        (template.escape(col("text")), get_role_field("loss_on_text")),
        (
            concat(lit(" "), get_role_field("closing")),
            get_role_field("loss_on_closing"),
        ),
    )
    segments = [
        struct(*alias_columns({"part": lit(part), "segment": segment, "loss": loss}))
        for part, (segment, loss) in enumerate(parts)
    ]
    return turns_with_state.select(
        "conv_id",
        zeroifnull("position").alias("position"),
        inline(array(*segments)),
        when(col("rejected"), REJECTED).otherwise(role).alias("state"),
    )


def render(
    segments: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    page_turns: int | None = None,
) -> DataFrame:
    """Concatenate segments into one row per ``conv_id`` and ``page``.

    Returns the ``formatted`` text, its ``segments`` with their loss flags, ``first_rejected`` (a
    position or null) and ``accepted`` (whether the page ends in an accepting state). Each row must
    fit in memory, so set ``page_turns`` to paginate large conversations; by default, all turns go
    on page 0.
    """
    position = col("position")
    state = col("state")
    page = floor(position / page_turns) if page_turns else lit(0).cast("long")
    sorted_segments = sort_array(
        collect_list(struct("position", "part", "segment", "loss"))
    )
    pages = segments.groupBy("conv_id", page.alias("page")).agg(
        sorted_segments.alias("segments"),
        F.min(when(state == REJECTED, position)).alias("first_rejected"),
        template.allows(max_by(state, position), lit(END)).alias("accepted"),
    )
    return pages.withColumn("formatted", array_join("segments.segment", ""))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted text back into an array of (``role``, ``text``) turns."""
    roles = [*template.roles.values(), template.other]
    role_by_opening = {role.opening: name for name, role in template.roles.items()}
    other_opening = re.escape(template.other.opening)
    divider = re.escape(template.divider)
    closing_pattern = _regex_alternation(role.closing for role in roles)
    pattern = f"(?s)(?:({_regex_alternation(role_by_opening)})|{other_opening} (.*?) {divider}) (.*?) (?:{closing_pattern})"

    def parse_turn(turn: Column) -> Column:
        opening, name, text = (
            regexp_extract(turn, pattern, group) for group in (1, 2, 3)
        )
        role = coalesce(_map_lookup(opening, role_by_opening), template.unescape(name))
        return struct(role.alias("role"), template.unescape(text).alias("text"))

    return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)


def extract_trainable_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Unescape and concatenate the segments of a rendered row that count towards the loss."""
    trainable = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(trainable, lambda segment: template.unescape(segment["segment"])), ""
    )


def _map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
