"""Format conversations for training as text segments, each with a loss flag.

A template defines each role's turn delimiters and a finite-state machine whose state is the previous
role. Because the state depends only on the previous row, transitions are validated with a window
calculation, and a conversation of any length is formatted in parallel.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    replace,
    struct,
    when,
)

from ridgeline.llm import arrays
from ridgeline.operators.columns import alias_columns
from ridgeline.operators.ordered import OrderedGroups

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, error string"
)
_DIGEST_TYPES = [pa.int64(), *[pa.int64(), pa.string()] * 3]
_DIGEST_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Role:
    """A state in the state machine: its turn header and the roles allowed to follow it."""

    header: str
    followed_by: Sequence[str]
    may_open: bool = False
    may_close: bool = False
    loss: bool = False
    """Whether the model is trained on the turn's text."""
    end_loss: bool = False
    """Whether the model is also trained on the end-of-turn delimiter."""


@dataclass(frozen=True)
class ChatTemplate:
    """The roles and turn delimiters of a chat format.

    In message text, backslashes are doubled and each of the `control_strings` is escaped as a
    backslash followed by its list index, so that content cannot be mistaken for a delimiter.
    """

    roles: Mapping[str, Role]
    end_of_turn: str
    other_header: tuple[str, str]
    """The prefix and suffix around the escaped name of an undeclared role."""
    control_strings: Sequence[str]

    def __post_init__(self) -> None:
        controls = self.control_strings
        if len(controls) > 10 or any(
            not c or c[0].isdigit() or "\\" in c for c in controls
        ):
            raise ValueError(
                "At most ten control strings, without backslash or leading digit"
            )
        for delimiter in (self.end_of_turn, self.other_header[1]):
            if delimiter not in controls or any(
                delimiter.startswith(delimiter[i:]) for i in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} must be a control string that cannot overlap itself"
                )
        headers = sorted(
            [self.other_header[0], *(role.header for role in self.roles.values())]
        )
        if any(
            current.startswith(previous)
            for previous, current in zip(headers, headers[1:])
        ):
            raise ValueError("No header may be the beginning of another")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in `text`."""
        replacements = [
            ("\\", "\\\\"),
            *((c, f"\\{i}") for i, c in enumerate(self.control_strings)),
        ]
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text
        )

    def unescape(self, text: str) -> str:
        """Reverse `escape` to recover the original text."""
        return re.sub(
            r"\\([\\0-9])",
            lambda match: (
                "\\" if match[1] == "\\" else self.control_strings[int(match[1])]
            ),
            text,
        )

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Parse a formatted turn, given without its end-of-turn delimiter, into role and text."""
        for name, role in self.roles.items():
            if formatted.startswith(role.header):
                return name, self.unescape(formatted.removeprefix(role.header))
        prefix, suffix = self.other_header
        name, text = formatted.removeprefix(prefix).split(suffix)
        return self.unescape(name), self.unescape(text)


HEADINGS_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("### System: ", ["user"], may_open=True),
        "user": Role("### User: ", ["assistant"], may_open=True),
        "assistant": Role(
            "### Assistant: ", ["user", "tool"], may_close=True, loss=True
        ),
        "tool": Role("### Tool: ", ["assistant", "tool"]),
    },
    end_of_turn="</turn>",
    other_header=("### <role>", "</role>"),
    control_strings=["###", "</turn>", "</role>"],
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Format each row of `turns` (`conv_id`, `turn`, `role`, `text`) as three segments.

    Returns `conv_id`, `segment` (zero-based index), `role`, `text`, `loss` and `error`. The error is
    `unknown_role`, `bad_opening`, `bad_order` or `bad_ending` if the turn fails validation, and null
    otherwise. Invalid turns are still formatted, so that the caller can decide what to drop.

    Rows are ordered by turn, nulls last, then by role and text; duplicate rows count as separate
    turns. A null role or text is treated as an empty string. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """

    def clean_string(name: str) -> Column:
        return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)

    cleaned = turns.select(
        *alias_columns(
            conv_id=col("conv_id").cast("long"), unnumbered=isnull("turn"), one=lit(1)
        ),
        "turn",
        clean_string("role"),
        clean_string("text"),
    )
    windowed = OrderedGroups(
        ["conv_id"],
        ["unnumbered", "turn", "role", "text"],
        running_sum={"number": "one"},
        previous={"state": "role"},
        following={"next_role": "role"},
    ).apply(cleaned)

    prefix, suffix = map(lit, template.other_header)
    header = concat(prefix, template.escape(col("role")), suffix)
    for name, role in template.roles.items():
        header = when(col("role") == name, role.header).otherwise(header)
    parts = [
        (header, lit(False)),
        (template.escape(col("text")), _role_has_flag(template, "loss")),
        (lit(template.end_of_turn), _role_has_flag(template, "end_loss")),
    ]
    first_segment = (col("number") - 1) * len(parts)
    segments = [
        struct(
            *alias_columns(
                segment=first_segment + offset, role="role", text=text, loss=loss
            )
        )
        for offset, (text, loss) in enumerate(parts)
    ]
    validated = windowed.withColumn("error", _validation_error(template))
    return validated.select("conv_id", inline(array(*segments)), "error")


def compute_round_trip_digests(
    segments: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Parse each formatted conversation and compute digests for comparison with the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (of role, newline, text, newline per turn),
    `loss_chars` and `loss_sha256` (of the unescaped text under the loss mask), `formatted_chars`
    and the first `error`. SHA-256 does not support partial aggregation, so each conversation streams
    through a single task, which holds one turn at a time.
    """
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    projected = ordered.select("conv_id", "text", "loss", "error")
    return projected.mapInArrow(partial(_digest_batches, template), _DIGEST_SCHEMA)


def _role_has_flag(template: ChatTemplate, flag: str) -> Column:
    return col("role").isin(
        [name for name, r in template.roles.items() if getattr(r, flag)]
    )


def _validation_error(template: ChatTemplate) -> Column:
    role, state = col("role"), col("state")
    transitions = [
        (state == name) & role.isin(list(r.followed_by))
        for name, r in template.roles.items()
    ]
    return (
        when(~role.isin(list(template.roles)), "unknown_role")
        .when(state.isNull() & ~_role_has_flag(template, "may_open"), "bad_opening")
        .when(
            state.isNotNull() & ~reduce(lambda a, b: a | b, transitions, lit(False)),
            "bad_order",
        )
        .when(
            isnull("next_role") & ~_role_has_flag(template, "may_close"), "bad_ending"
        )
    )


def _digest_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in arrays.chunked(batches)
        for row in zip(*batch.to_pydict().values())
    )
    digests = (
        (conv_id, *_digest_conversation(template, group))
        for conv_id, group in groupby(rows, itemgetter(0))
    )
    column_names = [column.split()[0] for column in _DIGEST_SCHEMA.split(",")]
    while chunk := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), _DIGEST_TYPES)), names=column_names
        )


def _digest_conversation(template: ChatTemplate, segments: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    buffer, first_error = "", None
    for _, text, loss, error in segments:
        formatted_chars += len(text)
        first_error = first_error or error
        *complete_turns, buffer = (buffer + text).split(template.end_of_turn)
        for role, content in map(template.read_turn, complete_turns):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        if loss:
            unescaped = template.unescape(text)
            loss_hash.update(unescaped.encode())
            loss_chars += len(unescaped)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        first_error,
    )
