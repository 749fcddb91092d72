"""Format conversations as training windows of whole turns within a token budget.

Window boundaries are computed from prefix sums of the turns' token counts. Every window after the first starts with
the conversation's system turn and recent history. These are context only: the loss mask covers each assistant message
exactly once.

Each boundary depends on the previous one, so a conversation is processed sequentially, with one window in memory at a
time. Very long conversations are first split into sections with a fixed number of turns, which are processed in
parallel. The system turn and the immediately preceding turns are replicated to each section as context.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long, div
from tokenloom.llm.chat_template import ChatTemplate
from tokenloom.llm.tasks import arrow_schema, configure_executors, sanitize_text
from tokenloom.operators.joins import explode_range, lookup_join, row_count
from tokenloom.operators.running import running_totals_by_any_key
from tokenloom.scratch import checkpoint, stage
from tokenloom.session import parallelism
from tokenloom.settings import require_positive
from tokenloom.tokenizing.base import Tokenizer

SYSTEM, ASSISTANT = "system", "assistant"
# The label that standard cross-entropy losses ignore.
IGNORED_LABEL = -100

WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_turns int, n_repeated int, text string, "
    "loss_spans array<struct<start: int, end: int>>, input_ids array<int>, loss_mask array<boolean>, "
    "over_budget boolean, sectioned boolean"
)
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowSettings:
    """Size limits and loss masking options for training windows.

    Attributes:
        max_tokens: token budget per window, including markers, context turns and new turns.
        history_turns, history_tokens: maximum history repeated as context, excluding the system turn.
        learn_closing: whether the loss mask includes the closing marker of an assistant turn.
        section_turns: turns per section. Each section starts a new window, so a conversation can span multiple tasks.
    """

    max_tokens: int = 2_048
    history_turns: int = 4
    history_tokens: int = 512
    learn_closing: bool = False
    section_turns: int = 1_024

    def __post_init__(self) -> None:
        require_positive(max_tokens=self.max_tokens, section_turns=self.section_turns)
        if min(self.history_turns, self.history_tokens) < 0:
            raise ValueError("the history cannot be negative")


class Turn(NamedTuple):
    """A turn's escaped ``header`` and ``body`` with their token ids. ``lent`` marks context from an earlier section."""

    conv_id: int | None
    section: int
    sectioned: bool
    lent: bool
    leads: bool
    role: str
    header: str
    body: str
    header_ids: np.ndarray
    body_ids: np.ndarray

    @property
    def n_tokens(self) -> int:
        """Number of tokens in the turn, including the closing token."""
        return len(self.header_ids) + len(self.body_ids) + 1


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    settings: WindowSettings = WindowSettings(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows, one row per window.

    A window has ``n_repeated`` context turns followed by ``n_turns`` new turns. ``first_turn`` is the zero-based
    position of the first new turn in its conversation. Each window is returned both as ``text`` with ``loss_spans`` in
    code points, and as ``input_ids`` with a ``loss_mask``. Unless a conversation is ``sectioned``, its windows are
    contiguous and ordered. When the remaining turns do not fit, a window ends after an assistant turn if it has one,
    to keep prompts with their responses.

    Text is never truncated: a turn that exceeds the budget gets its own window, flagged ``over_budget``, which
    ``build_training_sequences`` splits. The system turn is the conversation's first turn if it has that role, and is
    not repeated if it fills the budget alone.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are ordered
    by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept. Empty input produces no
    windows, and other columns are ignored.
    """
    spark = turns.sparkSession
    eos_token_id = tokenizer.eos_token_id
    schema = arrow_schema(WINDOW_SCHEMA)
    configure_executors(spark)
    sorted_turns = (
        _assign_sections(turns, settings)
        .repartition(parallelism(spark), "conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "place", *_TURN_ORDER)
    )
    header = F.concat(
        F.lit(template.opening), template.escape("role"), F.lit(template.separator)
    )
    for name, text in (("body", template.escape("text")), ("header", header)):
        encoded = tokenizer.encode(sorted_turns.withColumn("text", text))
        sorted_turns = encoded.withColumnsRenamed({"text": name, "ids": f"{name}_ids"})

    def iter_window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, section), section_turns in groupby(
            _iter_turns(batches), key=lambda turn: (turn.conv_id, turn.section)
        ):
            first_turn = section * settings.section_turns
            for context_turns, new_turns in choose_windows(section_turns, settings):
                yield _build_window_row(
                    context_turns,
                    new_turns,
                    first_turn,
                    template.closing,
                    eos_token_id,
                    settings,
                )
                first_turn += len(new_turns)

    def iter_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_window_rows(batches)
        while batch_rows := list(islice(rows, _WINDOWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows, strict=True))), schema
            )

    return (
        sorted_turns.withColumn("leads", F.col("place") == 0)
        .select(*Turn._fields)
        .mapInArrow(iter_window_batches, WINDOW_SCHEMA)
    )


def choose_windows(
    turns: Iterable[Turn], settings: WindowSettings
) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Yield the context turns and new turns of each window in a section."""
    system_turn, history, pending, pending_tokens = (
        None,
        deque(maxlen=settings.history_turns),
        [],
        0,
    )

    def pop_window() -> tuple[list[Turn], list[Turn]]:
        nonlocal pending, pending_tokens
        system_prefix = (
            [] if system_turn is None or system_turn is pending[0] else [system_turn]
        )
        available_tokens = settings.max_tokens - sum(
            turn.n_tokens for turn in system_prefix
        )
        pending_cumsum = list(
            accumulate((turn.n_tokens for turn in pending), initial=0)
        )
        history_cumsum = list(
            accumulate((turn.n_tokens for turn in reversed(history)), initial=0)
        )
        n_history = max(
            bisect_right(
                history_cumsum,
                min(settings.history_tokens, available_tokens - pending_cumsum[1]),
            )
            - 1,
            0,
        )
        n_new = max(
            bisect_right(pending_cumsum, available_tokens - history_cumsum[n_history])
            - 1,
            1,
        )
        if n_new < len(pending):
            n_new = next(
                (n for n in range(n_new, 0, -1) if pending[n - 1].role == ASSISTANT),
                n_new,
            )
        context_turns, new_turns = [
            *system_prefix,
            *islice(history, len(history) - n_history, None),
        ], pending[:n_new]
        history.extend(turn for turn in new_turns if turn is not system_turn)
        pending, pending_tokens = (
            pending[n_new:],
            pending_tokens - pending_cumsum[n_new],
        )
        return context_turns, new_turns

    for i, turn in enumerate(turns):
        if (
            i == 0
            and turn.leads
            and turn.role == SYSTEM
            and turn.n_tokens < settings.max_tokens
        ):
            system_turn = turn
        if not turn.lent:
            pending.append(turn)
            pending_tokens += turn.n_tokens
        elif turn is not system_turn:
            history.append(turn)
        while pending_tokens > settings.max_tokens:
            yield pop_window()
    while pending:
        yield pop_window()


def build_training_sequences(
    windows: DataFrame, eos_token_id: int, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Convert windows to training sequences: ``input_ids`` of at most ``max_tokens``, with aligned ``labels``.

    A label is the token id where the loss mask is set, and ``IGNORED_LABEL`` elsewhere; shifting is left to the
    trainer. An over-budget window is split into multiple rows with a zero-based ``part`` index. Each part after the
    first starts with the system turn, if it uses at most half the budget, followed by up to ``history_tokens``
    preceding tokens. This history is capped at half the remaining budget but always has at least one token to predict
    from, so every target contributes to the loss exactly once.

    Rows retain ``conv_id`` and ``first_turn``, including nulls, and add the target count ``n_targets``, which may be 0.
    Duplicate windows produce duplicate rows, empty input produces no rows, and other columns are ignored.

    Raises:
        ValueError: if the budget is too small for context and a target.
    """
    budget = settings.max_tokens
    n_tokens = F.size("input_ids")
    if budget < 4:
        raise ValueError("a sequence needs a budget of at least 4 tokens")
    # The only context an over-budget window can have is the system turn.
    first_eos_pos = F.array_position("input_ids", eos_token_id).cast("int")
    has_system = (
        (n_tokens > budget) & (F.col("n_repeated") > 0) & (first_eos_pos <= budget // 2)
    )
    n_system = F.col("n_system")
    n_history = F.col("n_history")
    offset = F.col("first")
    history_length = F.least(
        F.lit(max(settings.history_tokens, 1)), F.shiftright(budget - n_system, 1)
    )
    split_offsets = F.when(
        n_tokens > budget,
        F.sequence(F.lit(budget), n_tokens - 1, budget - n_system - n_history),
    )
    parts = (
        windows.select("conv_id", "first_turn", "input_ids", "loss_mask", "n_repeated")
        .withColumn("n_system", F.when(has_system, first_eos_pos).otherwise(0))
        .withColumn("n_history", history_length)
        .select(
            "*",
            F.posexplode(F.array_prepend(split_offsets.otherwise(F.array()), 0)).alias(
                "part", "first"
            ),
        )
        .withColumns(
            {
                name: F.when(offset > 0, F.col(name)).otherwise(0)
                for name in ("n_system", "n_history")
            }
        )
    )
    context = F.concat(
        F.slice("input_ids", 1, n_system),
        F.slice("input_ids", offset - n_history + 1, n_history),
    )
    ids, mask = (
        F.slice(name, offset + 1, budget - n_system - n_history)
        for name in ("input_ids", "loss_mask")
    )
    labels = F.zip_with(
        ids,
        mask,
        lambda token, is_target: F.when(is_target, token).otherwise(IGNORED_LABEL),
    )
    sequences = parts.select(
        "conv_id",
        "first_turn",
        "part",
        F.concat(context, ids).alias("input_ids"),
        F.concat(
            F.array_repeat(F.lit(IGNORED_LABEL), n_system + n_history), labels
        ).alias("labels"),
    )
    return sequences.withColumn(
        "n_targets", F.size(F.array_remove("labels", IGNORED_LABEL))
    )


def parse_new_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse the ``role`` and ``text`` of each new turn from a window's text, skipping context turns."""
    return F.slice(template.parse("text"), F.col("n_repeated") + 1, F.col("n_turns"))


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the text covered by a window's loss spans, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.substring("text", span.start + 1, span.end - span.start)
        )

    return F.array_join(F.transform("loss_spans", extract_span), "")


def _assign_sections(turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Assign each turn a ``section``. Its position, ``place``, is only needed in long conversations and is 0 elsewhere."""
    id_cols = (as_long(name).alias(name) for name in ("conv_id", "turn"))
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    rows = turns.select(*id_cols, *text_cols).withColumn("unnumbered", F.isnull("turn"))
    unsectioned_cols = {
        "section": as_long(0),
        "place": as_long(0),
        "lent": F.lit(False),
        "sectioned": F.lit(False),
    }
    keyed = rows.withColumn(
        "conversation", F.struct("conv_id")
    )  # Wrap the id in a struct for a null-safe join key.
    long_conversations = checkpoint(
        keyed.groupBy("conversation")
        .agg(row_count())
        .where(F.col("n_rows") > settings.section_turns)
    )
    if long_conversations.isEmpty():
        return rows.withColumns(unsectioned_cols)

    with_counts = lookup_join(
        keyed, long_conversations, ["conversation"], salt_by=_TURN_ORDER, how="left"
    )
    distinct_turns = stage(
        with_counts.where(F.isnotnull("n_rows"))
        .groupBy(*with_counts.columns)
        .agg(F.count("*").alias("copies"))
    )
    with_offsets = running_totals_by_any_key(
        distinct_turns,
        group=["conversation"],
        order=_TURN_ORDER,
        before={"first": "copies"},
    )
    with_positions = explode_range(
        with_offsets, "first", F.col("first") + F.col("copies"), "place"
    )
    position = F.col("place")
    last_position = F.col("n_rows") - 1
    is_system = (position == 0) & (F.col("role") == SYSTEM)
    needed_until = F.when(is_system, last_position).otherwise(
        F.least(position + settings.history_turns, last_position)
    )
    source_section = div(position, settings.section_turns)
    replicated = with_positions.withColumn(
        "section",
        F.explode(
            F.sequence(source_section, div(needed_until, settings.section_turns))
        ),
    )
    unsectioned = (
        with_counts.where(F.isnull("n_rows"))
        .select(*rows.columns)
        .withColumns(unsectioned_cols)
    )
    flag_cols = {"lent": F.col("section") > source_section, "sectioned": F.lit(True)}
    return unsectioned.union(
        replicated.withColumns(flag_cols).select(*unsectioned.columns)
    )


def _iter_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[Turn]:
    for batch in batches:
        *scalar_cols, header_ids, body_ids = batch.columns
        ids = (
            column.to_numpy(zero_copy_only=False) for column in (header_ids, body_ids)
        )
        yield from map(Turn, *(column.to_pylist() for column in scalar_cols), *ids)


def _build_window_row(
    context_turns: list[Turn],
    new_turns: list[Turn],
    first_turn: int,
    closing: str,
    eos_token_id: int,
    settings: WindowSettings,
) -> tuple:
    texts = []
    ids = []
    loss_flags = []
    spans = []
    length = 0
    eos_ids = np.array([eos_token_id], np.int32)
    for i, turn in enumerate([*context_turns, *new_turns]):
        is_target = i >= len(context_turns) and turn.role == ASSISTANT
        texts += turn.header, turn.body, closing
        ids += turn.header_ids, turn.body_ids, eos_ids
        loss_flags += False, is_target, is_target and settings.learn_closing
        start = length + len(turn.header)
        length = start + len(turn.body) + len(closing)
        if is_target:
            spans.append(
                (start, length if settings.learn_closing else length - len(closing))
            )
    input_ids = np.concatenate(ids)
    mask = np.repeat(loss_flags, list(map(len, ids)))
    metadata = new_turns[0].conv_id, first_turn, len(new_turns), len(context_turns)
    return (
        *metadata,
        "".join(texts),
        spans,
        input_ids,
        mask,
        len(input_ids) > settings.max_tokens,
        new_turns[0].sectioned,
    )
