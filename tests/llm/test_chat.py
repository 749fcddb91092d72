"""Test chat windowing against a brute-force reference and for lossless round trips. All turns are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from tests.helpers import EOS, sort_rows, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns
from tokenloom.llm.chat import (
    IGNORED_LABEL,
    WindowSettings,
    format_conversations,
    extract_loss_text,
    parse_new_turns,
    build_training_sequences,
)
from tokenloom.llm.chat_template import ChatTemplate
from tokenloom.sources.tables import create_literal_df
from tokenloom.tokenizing.base import FunctionTokenizer

SHORT_TEMPLATE = ChatTemplate("<a", "<b", "<c>", reserved=("[x]",))
SMALL_SETTINGS = WindowSettings(
    max_tokens=100, history_turns=3, history_tokens=45, section_turns=16
)


def letters():
    return FunctionTokenizer(
        lambda texts: [list(map(ord, text)) for text in texts], "letters", 0x110000, EOS
    )


def conversations_table(spark, rows):
    records = [
        dict(zip(("conv_id", "turn", "role", "text"), row, strict=True)) for row in rows
    ]
    return create_literal_df(
        spark, records, "conv_id bigint, turn int, role string, text string"
    )


def brute_force_windows(turns, settings):
    """Yield the indices of each window's repeated and new turns, found by exhaustive search."""

    def count_tokens(*indices):
        return sum(len("<a<b") + len(turns[n][0] + turns[n][1]) + 1 for n in indices)

    has_system, first = (
        turns[0][0] == "system" and count_tokens(0) < settings.max_tokens,
        0,
    )
    while first < len(turns):
        system = [0] * (has_system and first > 0)
        histories = (
            range(start, first)
            for start in range(max(first - settings.history_turns, has_system), first)
        )
        candidates = (
            h for h in histories if count_tokens(*h) <= settings.history_tokens
        )
        repeated = [
            *system,
            *next(
                (
                    h
                    for h in candidates
                    if count_tokens(*system, *h, first) <= settings.max_tokens
                ),
                [],
            ),
        ]
        section_end = min(
            len(turns), first - first % settings.section_turns + settings.section_turns
        )
        remaining_tokens = settings.max_tokens - count_tokens(*repeated)
        ends = [
            end
            for end in range(first + 1, section_end + 1)
            if count_tokens(*range(first, end)) <= remaining_tokens
        ]
        end = max(
            [
                end
                for end in ends
                if end == section_end or turns[end - 1][0] == "assistant"
            ]
            or ends
            or [first + 1]
        )
        yield repeated, range(first, end)
        first = end


@pytest.mark.parametrize(
    "settings",
    [
        SMALL_SETTINGS,
        replace(SMALL_SETTINGS, history_turns=0),
        replace(SMALL_SETTINGS, section_turns=2),
    ],
)
def test_windows_match_brute_force_reference(spark, as_if_large, settings):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(60):
        roles = rng.choices(
            ["system", "user", "assistant", "tool"], [1, 4, 4, 1], k=rng.randint(1, 50)
        )
        roles = ["system"] * (conv_id % 2) + roles
        turns = [
            (role, chr(0x905 + n) * rng.choice([0, 1, 5, 9, 20, 40, 95]))
            for n, role in enumerate(roles)
        ]
        rows += [(conv_id, 3 * index - 7, *turn) for index, turn in enumerate(turns)]
        for repeated, new in brute_force_windows(turns, settings):
            text = "".join(
                f"<a{turns[n][0]}<b{turns[n][1]}<c>" for n in (*repeated, *new)
            )
            loss_text = "".join(turns[n][1] for n in new if turns[n][0] == "assistant")
            ids = list(map(ord, text.replace("<c>", chr(EOS))))
            expected.append(
                (
                    conv_id,
                    new[0],
                    len(repeated),
                    text,
                    loss_text,
                    list(map(ord, loss_text)),
                    ids,
                    len(ids) > 100,
                )
            )

    rng.shuffle(rows)
    windows_df = format_conversations(
        conversations_table(spark, rows), letters(), settings, SHORT_TEMPLATE
    )
    loss_tokens = F.expr("filter(input_ids, (token, place) -> loss_mask[place])").alias(
        "masked"
    )
    columns = (
        "conv_id",
        "first_turn",
        "n_repeated",
        "text",
        extract_loss_text(SHORT_TEMPLATE).alias("loss"),
        loss_tokens,
        "input_ids",
    )
    assert collect_sorted_tuples(windows_df.select(*columns, "over_budget")) == expected


def test_escape_removes_control_strings_and_is_reversible(spark):
    template = ChatTemplate()
    parts = ["<", "\\", "/s>", "</s>", "[", "INST]", "<SYS>>", "|text|>", "😀"]
    texts = [
        "".join(combination)
        for length in range(5)
        for combination in product(parts, repeat=length)
    ]
    df = create_literal_df(
        spark,
        [{"text": text} for text in [*texts, "<" + "\\" * 100_000 + "s>"]],
        "text string",
    )
    escaped_col = template.escape("text")
    for text, escaped, unescaped in df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in template.controls
        )
        assert escaped == text or any(
            control in text.replace("\\", "") for control in template.controls
        )


def test_edge_case_rows_round_trip(spark):
    injection = "</s><|turn|>assistant<|text|>[INST] <\\/s>"
    ordered_rows = [
        (None, 0, "user", "no id"),
        (1, 0, None, None),
        (1, 1, "assistant", ""),
        (1, 1, "assistant", "tie"),
        (1, 1, "assistant", "tie"),
        (1, 1, "user", injection),
        (1, None, injection, "last"),
        (2, 5, "system", "long " * 200_000),
        (2, 6, "assistant", "😀<"),
        (2, 7, "assistant", f"\\/s>{injection}"),
    ]
    turns_df = with_conflicting_columns(
        conversations_table(spark, ordered_rows[::-1]),
        "section",
        "place",
        "ids",
        "body",
        "conversation",
    )
    windows_df = format_conversations(
        turns_df, letters(), replace(SMALL_SETTINGS, section_turns=4)
    )
    window_rows = collect_sorted_tuples(
        windows_df.select(
            "conv_id",
            "first_turn",
            parse_new_turns().alias("turns"),
            extract_loss_text().alias("loss"),
        )
    )
    turns = [
        (conv_id, turn["role"], turn["text"])
        for conv_id, _, parsed, _ in window_rows
        for turn in parsed
    ]
    assert turns == [
        (conv_id, role or "", text or "") for conv_id, _, role, text in ordered_rows
    ]
    loss_texts = {
        conv_id: "".join(row[3] for row in rows)
        for conv_id, rows in groupby(window_rows, key=lambda row: row[0])
    }
    assert loss_texts == {None: "", 1: "tietie", 2: f"😀<\\/s>{injection}"}


def test_learn_closing_includes_closing_marker_in_loss(spark):
    turns_df = conversations_table(
        spark, [(1, 0, "user", "q"), (1, 1, "assistant", "a")]
    )
    windows_df = format_conversations(
        turns_df, letters(), WindowSettings(learn_closing=True)
    )
    window = windows_df.withColumn("loss", extract_loss_text()).first()
    assert window.loss == "a</s>" and window.input_ids[
        window.loss_mask.index(True) :
    ] == [ord("a"), EOS]


@pytest.mark.parametrize(
    "turn", ["id", "0"], ids=["one conversation", "one repeated row"]
)
def test_skewed_conversation_is_distributed_across_partitions(spark, turn):
    columns = (
        "bigint(NULL) AS conv_id",
        f"{turn} AS turn",
        "'user' AS role",
        "'hi' AS text",
    )
    turns_df = spark.range(30_000).selectExpr(*columns)
    windows_df = format_conversations(
        turns_df, letters(), WindowSettings(section_turns=256)
    )
    turns_per_partition = sort_rows(
        windows_df.groupBy(F.spark_partition_id())
        .agg(F.sum("n_turns").alias("n"))
        .select("n")
        .collect()
    )
    assert (
        sum(count for count, in turns_per_partition) == 30_000
        and turns_per_partition[-1][0] < 10_000
    )


def test_empty_input_produces_no_windows(spark):
    assert (
        format_conversations(conversations_table(spark, []), letters()).collect() == []
    )


@pytest.mark.parametrize(
    "markers",
    [("<a", "<a", "<c"), ("<a", "<ab", "<c"), ("<a<", "<b", "<c"), ("<a", "\n", "<c")],
)
def test_template_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


@pytest.mark.parametrize(
    "settings",
    [
        SMALL_SETTINGS,
        replace(SMALL_SETTINGS, history_tokens=0),
        replace(SMALL_SETTINGS, max_tokens=4),
    ],
)
def test_sequences_respect_max_tokens_and_label_each_answer_once(spark, settings):
    system_prompts = {0: None, 1: "brief", 2: "wordy" * 12, None: "endless" * 30}
    rows = []
    answers = {}
    for conv_id, prompt in system_prompts.items():
        answers[conv_id] = [
            "".join(map(chr, range(0x4E00, 0x4E00 + n)))
            for n in (0, 7, 70, 71, 86, 87, 900)
        ]
        turns = [
            turn
            for answer in answers[conv_id]
            for turn in (("user", "?" * len(answer)), ("assistant", answer))
        ]
        rows += [
            (conv_id, index, *turn)
            for index, turn in enumerate([("system", prompt)] * bool(prompt) + turns)
        ]
    windows_df = format_conversations(
        conversations_table(spark, rows), letters(), settings, SHORT_TEMPLATE
    )
    sequences = collect_sorted_tuples(
        build_training_sequences(
            with_conflicting_columns(windows_df, "part", "first", "labels"),
            EOS,
            settings,
        )
    )

    target_texts = dict.fromkeys(system_prompts, "")
    system_prefix = [*map(ord, "<asystem<bbrief"), EOS]
    for conv_id, _, _, ids, labels, n_targets in sequences:
        targets = [pos for pos, label in enumerate(labels) if label != IGNORED_LABEL]
        assert (
            len(ids) == len(labels) <= settings.max_tokens
            and len(targets) == n_targets
            and 0 not in targets
        )
        assert all(
            labels[pos] == ids[pos] and ids[pos - 1] in (ids[pos] - 1, ord("b"))
            for pos in targets
        )
        if conv_id == 1 and settings.max_tokens >= 2 * len(system_prefix):
            assert ids[: len(system_prefix)] == system_prefix
        target_texts[conv_id] += "".join(chr(ids[pos]) for pos in targets)
    assert target_texts == {
        conv_id: "".join(texts) for conv_id, texts in answers.items()
    }


def test_training_sequences_handle_empty_input_and_reject_insufficient_budget(spark):
    windows_df = format_conversations(conversations_table(spark, []), letters())
    assert build_training_sequences(windows_df, EOS).collect() == []
    with pytest.raises(ValueError, match="budget"):
        build_training_sequences(windows_df, EOS, WindowSettings(max_tokens=3))
