"""Chat template formatting for training data, with turn order validated by a state machine over roles.

The state is the role of the most recent turn. A turn's output depends only on the new state, and whether a transition
is valid depends only on the previous state. Text is therefore formatted map-side, and order is validated in blocks
using only turn numbers and roles, regardless of conversation length.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.llm.frames import text_or_empty
from tickertone.operators.joins import measure_and_join

TURNS_PER_BLOCK = 64

_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, faults long"
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, newline, text, ``turn_end`` and newline.

    A conversation must start with one of ``first_roles``, follow the transitions in ``next_roles`` and end with one of
    ``last_roles``. The loss mask covers the text of ``loss_roles`` and, with ``loss_on_turn_end``, their end tokens.
    """

    turn_start: str
    turn_end: str
    first_roles: Collection[str]
    next_roles: Mapping[str, Collection[str]]
    last_roles: Collection[str]
    loss_roles: Collection[str]
    loss_on_turn_end: bool = False
    other_controls: Collection[str] = ()

    def __post_init__(self):
        if any(
            len(token) < 2 or "\\" in token or "\n" in token for token in self.controls
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash or line feed"
            )
        if any(
            self.turn_end.startswith(token[i:])
            for token in self.controls
            for i in range(1, len(token))
        ):
            raise ValueError(
                "no control string may end as turn_end begins, or the end of a text could complete it"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens that must be escaped in roles and text."""
        return self.turn_start, self.turn_end, *self.other_controls


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
    loss_roles=("assistant",),
    other_controls=("<|endoftext|>",),
)


def format_turns(turns_df: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format each row, returning ``conv_id``, ``turn``, ``segments`` (``text``, ``loss``) and a nullable ``fault``.

    Roles and text are escaped so that content cannot terminate its turn: backslashes are doubled, and a backslash is
    inserted after the first character of each control token. Removing the escape backslashes restores the original.

    All turns are formatted, including those flagged by :func:`find_turn_order_errors`. A null role or text is treated
    as empty, and rows with a null ``conv_id`` form one conversation. Duplicate rows are preserved. Empty input yields
    empty output, and other columns are ignored.
    """
    role = text_or_empty("role")
    is_loss_role = text_or_empty("role").isin(*template.loss_roles)
    header = F.replace(_escape(role, template), F.lit("\n"), F.lit("\\\n"))
    parts = [
        (F.concat(F.lit(template.turn_start), header, F.lit("\n")), F.lit(False)),
        (_escape(text_or_empty(), template), is_loss_role),
        (F.lit(template.turn_end), is_loss_role & F.lit(template.loss_on_turn_end)),
        (F.lit("\n"), F.lit(False)),
    ]
    segments = F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
    )
    join_key = F.struct("conv_id", "turn").alias("key")
    errors_df = find_turn_order_errors(turns_df, template).select(join_key, "fault")
    validated_df = measure_and_join(
        turns_df.select(join_key, segments.alias("segments")),
        errors_df,
        ["key"],
        "segments",
        "left",
    )
    return validated_df.select("key.*", "segments", "fault")


def find_turn_order_errors(
    turns_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return ``conv_id``, ``turn`` and ``fault`` for each turn that the template's state machine rejects.

    The error is ``unnumbered`` (null turn number, sorted last), ``repeated`` (duplicate turn number),
    ``unexpected_role`` (invalid transition) or ``unfinished`` (invalid final role). Validation continues from the
    observed role, so each error is reported at the turn where it occurs. Gaps in turn numbers are allowed.
    """
    roles_df = turns_df.groupBy("conv_id", "turn").agg(
        F.max(text_or_empty("role")).alias("role"), F.count("*").alias("rows")
    )
    block = F.floor(F.col("turn") / TURNS_PER_BLOCK)
    order = F.asc_nulls_last("turn")
    block_window = Window.partitionBy("conv_id", block).orderBy(order)
    roles_df = roles_df.withColumns(
        {
            "before": F.lag("role").over(block_window),
            "after": F.lead("role").over(block_window),
        }
    )
    # Only the first and last turn of each block go into the conversation-wide window partition.
    edge_window = Window.partitionBy(
        "conv_id", F.when(F.isnotnull("before") & F.isnotnull("after"), block)
    ).orderBy(order)
    prev_role = F.coalesce("before", F.lag("role").over(edge_window))
    next_role = F.coalesce("after", F.lead("role").over(edge_window))

    role = F.col("role")
    is_allowed = F.when(prev_role.isNull(), role.isin(*template.first_roles))
    for from_role, to_roles in template.next_roles.items():
        is_allowed = is_allowed.when(prev_role == from_role, role.isin(*to_roles))
    error_type = (
        F.when(F.isnull("turn"), "unnumbered")
        .when(F.col("rows") > 1, "repeated")
        .when(~is_allowed.otherwise(False), "unexpected_role")
        .when(next_role.isNull() & ~role.isin(*template.last_roles), "unfinished")
    )
    return roles_df.select("conv_id", "turn", error_type.alias("fault")).where(
        F.isnotnull("fault")
    )


def parse_turns(
    formatted_text: str, template: ChatTemplate = CHATML
) -> list[tuple[str, str]]:
    """Parse formatted text into an unescaped ``(role, text)`` pair for each turn."""
    start = re.escape(template.turn_start)
    end = re.escape(template.turn_end)
    turns = re.findall(
        rf"{start}((?:\\.|[^\\\n])*)\n(.*?){end}\n", formatted_text, re.DOTALL
    )
    return [(_unescape(role), _unescape(text)) for role, text in turns]


def audit_formatted_turns(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of :func:`format_turns` and compute audit metrics for each conversation.

    ``n_turns`` and ``turns_sha256`` cover the parsed turns, with role and text each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask, ``formatted_chars`` covers all
    text, and ``faults`` counts rows with an error. Ties on ``turn`` are ordered by role, then text. Digests cannot be
    partially aggregated, so each conversation streams through a single task, one batch of rows at a time.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    ).toNullable()
    row_type = pa.struct(to_arrow_schema(schema))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            (conv_id, *_audit_conversation(turns, template))
            for conv_id, turns in groupby(rows, itemgetter("conv_id"))
        )
        for audit_batch in batched(audits, 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(audit_batch, row_type))

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "segments"
    )
    return sorted_df.select("conv_id", "segments", "fault").mapInArrow(
        audit_partition, schema
    )


def _audit_conversation(rows: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = error_count = 0
    for row in rows:
        formatted_text = "".join(segment["text"] for segment in row["segments"])
        loss_text = _unescape(
            "".join(segment["text"] for segment in row["segments"] if segment["loss"])
        )
        for role, text in parse_turns(formatted_text, template):
            turns_hash.update(f"{role}\n{text}\n".encode())
            turn_count += 1
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted_text)
        error_count += row["fault"] is not None
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        error_count,
    )


def _escape(text: Column, template: ChatTemplate) -> Column:
    token_start_pattern = "|".join(
        rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)" for token in template.controls
    )
    return F.regexp_replace(text, rf"\\|{token_start_pattern}", r"$0\\")


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)
