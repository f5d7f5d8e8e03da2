"""Format conversations as training text, with a loss flag on every segment.

A template defines how a turn is formatted and which role sequences are valid. A short conversation
is formatted and validated by one task after a single shuffle. Long conversations are range
partitioned, so each can span multiple tasks. A task does not know the start state of its slice of
a conversation, so it runs the state machine from every state, and the resulting state mappings of
consecutive slices are composed afterwards.
"""

import re
import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, batched, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    make_valid_utf8,
    max_by,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.llm.corpus import slice_text_batches, text_string, checkpoint_to_parquet
from assayer.operators.joins import lookup_join
from assayer.sizes import row_count, store

PARTS_PER_BATCH = 64
PART_SCHEMA = (
    "conv_id bigint, part bigint, n_turns bigint, formatted string,"
    " segments array<struct<start: int, end: int, loss: boolean>>, exits array<int>"
)


def _default_role_transitions() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the roles included in the loss, and the valid role sequences.

    A turn consists of ``opening``, the percent-encoded role, ``separator``, the text and
    ``closing``. In the text, ``escape`` is doubled and the n-th entry of ``controls`` is replaced
    by ``escape`` followed by the digit n, which prevents marker injection. ``transitions`` maps
    each state (initial state first) to its allowed roles and their next states. A complete
    conversation ends in a ``final`` state.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    controls: Sequence[str] = ("###", "</turn>")
    escape: str = "\\"
    learned: Sequence[str] = ("assistant",)
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_role_transitions
    )
    final: Sequence[str] = ("answered",)

    def __post_init__(self) -> None:
        reserved = self.escape + string.digits
        if len(self.escape) != 1 or len(self.controls) > 9:
            raise ValueError(
                "expected one escape character and at most nine control strings"
            )
        if any(c[:1] in reserved or self.escape in c for c in self.controls):
            raise ValueError("a control string must not look like an escape sequence")
        if quote(self.separator[:1], safe="%") == self.separator[:1]:
            raise ValueError(
                "the separator must begin with a character that no role can hold"
            )
        suffixes = tuple(self.closing[start:] for start in range(1, len(self.closing)))
        if self.closing.startswith(suffixes) or not any(
            c in self.closing for c in self.controls
        ):
            raise ValueError(
                "the closing must hold a control string and not overlap itself"
            )

    @cached_property
    def states(self) -> list[str | None]:
        """All states. The last is None, the unrecoverable error state for an out-of-order turn."""
        targets = (
            state for by_role in self.transitions.values() for state in by_role.values()
        )
        return [*dict.fromkeys([*self.transitions, *targets]), None]

    def step(self, state: str | None, role: str) -> str | None:
        """Return the next state after a turn by ``role``."""
        return self.transitions.get(state, {}).get(role)

    def status(self, state: str | None) -> str:
        """Return the status of a conversation that ends in ``state``."""
        return (
            "invalid"
            if state is None
            else "complete" if state in self.final else "unfinished"
        )

    @cached_property
    def _codes(self) -> dict[str, str]:
        codes = {
            control: f"{self.escape}{n}" for n, control in enumerate(self.controls, 1)
        }
        return {self.escape: 2 * self.escape, **codes}

    def escaped(self, text: str) -> str:
        """Escape the control strings and escape characters in ``text``."""
        return _replace_all(text, self._codes)

    def unescaped(self, text: str) -> str:
        """Reverse the escaping applied by ``escaped``."""
        return _replace_all(text, {code: plain for plain, code in self._codes.items()})

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Format a turn as a list of ``(segment, loss flag)`` pairs."""
        header = self.opening + quote(role, safe="") + self.separator
        return [
            (header, False),
            (self.escaped(text), role in self.learned),
            (self.closing, False),
        ]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted turns into ``(role, text)`` pairs."""
        for turn in formatted.split(self.closing)[:-1]:
            role, _, text = turn.removeprefix(self.opening).partition(self.separator)
            yield unquote(role), self.unescaped(text)


def _replace_all(text: str, replacements: Mapping[str, str]) -> str:
    if not any(old in text for old in replacements):
        return text
    return re.sub(
        "|".join(map(re.escape, replacements)), lambda m: replacements[m[0]], text
    )


def _iter_parts(
    turns: Iterable[dict], template: ChatTemplate, part_turns: int
) -> Iterator[tuple]:
    """Yield ``PART_SCHEMA`` rows from sorted turns.

    ``exits`` maps each possible start state of the task's slice of the conversation to the state
    at the end of the part. The upper 32 bits of ``part`` hold the partition id.
    """
    first_part_id = TaskContext.get().partitionId() << 32
    for conv_id, conv_turns in groupby(turns, itemgetter("conv_id")):
        states = template.states
        for part_id, chunk in enumerate(batched(conv_turns, part_turns), first_part_id):
            segments = []
            for turn in chunk:
                states = [template.step(state, turn["role"]) for state in states]
                segments += template.segments(turn["role"], turn["text"])
            texts, loss_flags = zip(*segments)
            offsets = list(accumulate(map(len, texts), initial=0))
            spans = list(zip(offsets, offsets[1:], loss_flags))
            exit_states = list(map(template.states.index, states))
            yield conv_id, part_id, len(chunk), "".join(texts), spans, exit_states


def _turn_order() -> list[Column]:
    return [asc("conv_id"), asc_nulls_last("turn"), asc("role")]


def _format_partitions(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Sort the turns within each partition and format them as ``PART_SCHEMA`` rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(PART_SCHEMA))

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in slice_text_batches(batches) for row in batch.to_pylist()
        )
        for parts in batched(_iter_parts(rows, template, part_turns), PARTS_PER_BATCH):
            yield pa.record_batch(list(zip(*parts)), schema=arrow_schema)

    sorted_turns = turns.sortWithinPartitions(*_turn_order(), "text")
    return sorted_turns.select("conv_id", "role", "text").mapInArrow(
        format_batches, PART_SCHEMA
    )


def _conversation_key() -> Column:
    """Return the conversation join key, wrapped in a struct so that null ids also match."""
    return struct("conv_id").alias("conversation")


def _format_short_conversations(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Format each short conversation as one part, with ``n_parts`` and its end ``state``."""
    parts = _format_partitions(turns.repartition("conv_id"), template, part_turns)
    single_part_cols = {
        "part": expr("0L"),
        "n_parts": expr("1L"),
        "state": get("exits", 0),
    }
    return parts.withColumns(single_part_cols)


def _format_long_conversations(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Format each long conversation as multiple parts, with ``n_parts`` and its end ``state``."""
    partitioned = turns.repartitionByRange(*_turn_order())
    parts = checkpoint_to_parquet(
        _format_partitions(partitioned, template, part_turns), "conversations"
    )
    parts = parts.select("*", _conversation_key())
    per_task = parts.groupBy("conversation", shiftright("part", 32).alias("task")).agg(
        count("*").alias("n_parts"), max_by("exits", "part").alias("exits")
    )
    sorted_exits = sort_array(collect_list(struct("task", "exits")))
    end_state = aggregate(
        sorted_exits, lit(0), lambda state, task: get(task.exits, state)
    )
    grouped = per_task.groupBy("conversation")
    summaries = store(
        grouped.agg(F.sum("n_parts").alias("n_parts"), end_state.alias("state"))
    )
    return lookup_join(parts, summaries, ["conversation"], ["part"], "inner").drop(
        "conversation"
    )


def _split_by_length(turns: DataFrame, long_keys: DataFrame) -> list[DataFrame]:
    keyed = turns.select("*", _conversation_key())
    return [
        lookup_join(keyed, long_keys, ["conversation"], ["turn", "text"], how).drop(
            "conversation"
        )
        for how in ("left_anti", "left_semi")
    ]


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), *, part_turns: int = 512
) -> DataFrame:
    """Format the ``(conv_id, turn, role, text)`` rows of each conversation, ordered by ``turn``.

    Returns parts of at most ``part_turns`` whole turns; only longer conversations are split.
    The columns are ``conv_id``, ``part`` (ascending within the conversation), ``n_parts``, the
    conversation's ``status`` (``complete``, ``unfinished`` or ``invalid``), and the part's
    ``n_turns``, ``formatted`` text and ``segments``. Each segment has ``start`` and ``end`` offsets
    in code points and a ``loss`` flag.

    No turns are dropped. A null text or role is treated as empty. An unexpected role, for example
    from a duplicate row, makes the conversation invalid. Null turn numbers sort last, and ties are
    broken by role and text. Rows with a null id form one conversation. Empty input returns an
    empty DataFrame.
    """
    role = make_valid_utf8(coalesce(col("role").cast("string"), lit(""))).alias("role")
    df = turns.select(col("conv_id").cast("bigint"), "turn", role, text_string())
    long_keys = store(
        df.groupBy(_conversation_key()).count().where(col("count") > part_turns)
    )
    if row_count(long_keys):
        short_convs, long_convs = _split_by_length(df, long_keys)
        parts = _format_long_conversations(long_convs, template, part_turns)
        parts = parts.unionByName(
            _format_short_conversations(short_convs, template, part_turns)
        )
    else:
        parts = _format_short_conversations(df, template, part_turns)
    statuses = lit([template.status(state) for state in template.states])
    status = get(statuses, col("state")).alias("status")
    return parts.select(
        "conv_id", "part", "n_parts", status, "n_turns", "formatted", "segments"
    )
