"""Format conversations for training and parse them back, using only native Spark expressions."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.expressions import let
from reviewlake.operators.joins import NULL_SAFE_KEY, Salting, with_null_safe_key
from reviewlake.operators.ordering import with_row_number
from reviewlake.session import materialize

SEGMENT_TURNS = 512

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that define a chat format.

    Output starts with ``begin``. Consecutive turns by the same role are joined with ``separator``
    and wrapped in that role's two markers from ``marks``. Other roles use the ``named`` markers:
    the role name follows the first, and the turns go between the second and third.

    Texts are escaped by doubling backslashes and inserting one after the first character of any
    control string. This prevents marker injection and is fully reversible.
    """

    begin: str
    marks: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]
    separator: str

    def __post_init__(self):
        openers = [self.named[0], *(opener for opener, _ in self.marks.values())]
        markers = [
            self.begin,
            self.separator,
            self.named[1],
            *openers,
            *set(self._closers),
        ]
        if len(set(markers)) < len(markers):
            raise ValueError("Only closing marks may be used twice")
        for marker, other in product(self.controls, repeat=2):
            suffixes = (marker[start:] for start in range(marker == other, len(marker)))
            overlaps = any(
                suffix.startswith(other) or other.startswith(suffix)
                for suffix in suffixes
            )
            if len(marker) < 2 or "\\" in marker or overlaps:
                raise ValueError(
                    f"{marker!r} is too short, has a backslash or overlaps {other!r}"
                )

    @property
    def controls(self) -> list[str]:
        """All control strings."""
        return sorted(
            {self.begin, self.separator, *self.named, *chain(*self.marks.values())}
        )

    @property
    def _closers(self) -> list[str]:
        return [self.named[2], *(closer for _, closer in self.marks.values())]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        return F.regexp_replace(
            text, rf"(?s)(?=\\|{_regex_alternation(self.controls)}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped with ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        """Return the opening marker for turns by ``role``."""
        fallback = F.concat(
            F.lit(self.named[0]), self.escape(role), F.lit(self.named[1])
        )
        return F.coalesce(
            *[F.when(role == name, markers[0]) for name, markers in self.marks.items()],
            fallback,
        )

    def closing(self, role: Column) -> Column:
        """Return the closing marker for turns by ``role``."""
        role_cases = [
            F.when(role == name, markers[1]) for name, markers in self.marks.items()
        ]
        return F.coalesce(*role_cases, F.lit(self.named[2]))

    def read_turns(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into an array of ``(role, text)`` structs."""

        def parse_block(block: Column) -> Column:
            role_marker, text_marker = self.named[:2]
            escaped_role = F.substring_index(
                F.substr(block, F.lit(len(role_marker) + 1)), text_marker, 1
            )
            role_cases = [
                F.when(block.startswith(markers[0]), role)
                for role, markers in self.marks.items()
            ]
            role = F.coalesce(*role_cases, self.unescape(escaped_role)).alias("role")
            openers = [
                text_marker,
                self.separator,
                *(opener for opener, _ in self.marks.values()),
            ]
            texts = F.filter(
                F.split(block, _regex_alternation(openers)), lambda _, index: index > 0
            )
            return F.transform(
                texts, lambda text: F.struct(role, self.unescape(text).alias("text"))
            )

        blocks = F.split(
            F.substr(formatted, F.lit(len(self.begin) + 1)),
            _regex_alternation(self._closers),
        )
        return F.flatten(F.transform(F.array_remove(blocks, ""), parse_block))

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text of each span."""

        def extract_span(span: Column) -> Column:
            return F.substr(formatted, span["start"] + 1, span["end"] - span["start"])

        return F.transform(spans, lambda span: self.unescape(extract_span(span)))


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    marks={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    named=("[ROLE]", "[TEXT]", "[/ROLE]"),
    separator="[MORE]",
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    *,
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows into one row per ``conv_id`` and ``segment``.

    ``formatted`` is the rendered text. ``loss_spans`` (zero-based code point offsets, exclusive
    ``end``) cover each turn of ``trained_role``, excluding markers. Conversations longer than
    ``segment_turns`` are split into ``n_segments`` of up to that many turns, spreading them across
    rows and tasks whatever their length. All others have only segment 0, regardless of numbering.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other input columns are ignored, and empty input returns no rows.
    """
    role, text = (
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    )
    filled = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", role, text
    )
    keys = ["conv_id", "segment", "n_segments"]
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    segments = (
        _assign_segments(filled, segment_turns)
        .groupBy(keys)
        .agg(sorted_turns.alias("turns"))
    )

    def render_segment(parts: Column) -> Column:
        formatted = F.concat_ws("", F.lit(template.begin), parts["text"]).alias(
            "formatted"
        )
        return F.struct(
            formatted,
            _compute_loss_spans(parts, len(template.begin)).alias("loss_spans"),
        )

    blocks = _merge_same_role(F.col("turns"))
    parts = F.flatten(
        F.transform(
            blocks, lambda block: _render_block_parts(block, template, trained_role)
        )
    )
    return segments.select(*keys, F.inline(F.array(let(parts, render_segment))))


def _assign_segments(turns: DataFrame, size: int) -> DataFrame:
    """Add ``segment`` and ``n_segments``. Only conversations of over ``size`` turns are ranked."""
    single_segment_cols = {
        "segment": F.lit(0).cast("long"),
        "n_segments": F.lit(1).cast("long"),
    }
    keyed = with_null_safe_key(turns, ["conv_id"])
    segment_counts = keyed.groupBy(NULL_SAFE_KEY).agg(
        F.ceil(F.count("*") / size).alias("n_segments")
    )
    long_conversations = materialize(segment_counts.filter("n_segments > 1"))
    if long_conversations.isEmpty():
        return turns.withColumns(single_segment_cols)
    salted_join = partial(
        Salting.measure(keyed, NULL_SAFE_KEY).join,
        keyed,
        long_conversations,
        spread_by=_TURN_ORDER,
    )
    ranked = with_row_number(
        salted_join("inner"), _TURN_ORDER, "place", within=["conv_id"]
    )
    segmented = ranked.withColumn("segment", F.floor((F.col("place") - 1) / size)).drop(
        "place"
    )
    return (
        salted_join("left_anti").withColumns(single_segment_cols).unionByName(segmented)
    )


def _merge_same_role(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = F.struct(
            last_block["role"], F.array_append(last_block["texts"], turn["text"])
        )
        merged_blocks = F.concat(
            F.slice(blocks, 1, F.size(blocks) - 1),
            F.array(extended_block).cast(_BLOCKS_TYPE),
        )
        new_block = F.array(F.struct(turn["role"], F.array(turn["text"]))).cast(
            _BLOCKS_TYPE
        )
        return F.when(last_block["role"] == turn["role"], merged_blocks).otherwise(
            F.concat(blocks, new_block)
        )

    return F.aggregate(turns, F.array().cast(_BLOCKS_TYPE), append_turn)


def _render_block_parts(
    block: Column, template: ChatTemplate, trained_role: str
) -> Column:
    """Return a block's markers and escaped texts in order, each with a ``trained`` flag."""
    role = block["role"]

    def make_part(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        marker = F.when(index == 0, template.opening(role)).otherwise(
            template.separator
        )
        return F.array(
            make_part(marker), make_part(template.escape(text), role == trained_role)
        )

    turn_parts = F.flatten(F.transform(block["texts"], render_turn))
    return F.concat(turn_parts, F.array(make_part(template.closing(role))))


def _compute_loss_spans(parts: Column, start_offset: int) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        start, spans = acc["end"], acc["spans"]
        end = (start + F.length(part["text"])).alias("end")
        extended_spans = F.concat(spans, F.array(F.struct(start.alias("start"), end)))
        return F.struct(
            end, F.when(part["trained"], extended_spans).otherwise(spans).alias("spans")
        )

    initial = F.struct(
        F.lit(start_offset).alias("end"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(parts, initial, accumulate_spans)["spans"]


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
