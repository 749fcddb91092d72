"""Tests for anchor-based PII detection, checked against full-text regex matching. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import read_rows, collect_sorted_tuples
from tests.llm.corpora import documents, with_conflicting_columns
from tokenloom.llm import queries
from tokenloom.llm.pii import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits(value)))
    )
    return sum(n - 9 if n > 9 else n for n in weighted_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}
FRAGMENTS = [
    *"@.+- ()a0é😀_٣\n",
    "1.2",
    "255",
    "256",
    "00",
    "b.c",
    "+1 555",
    "0000000",
    "4111 1111 1111 1111",
]


def find_spans_by_regex(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if PATTERNS[kind][1](match[0])
        ),
        key=lambda s: s[1],
    )


@settings(deadline=None, max_examples=1_500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_base_spans_match_regex(text):
    assert [
        span for span in find_pii_spans(text) if span.kind in BASE_KINDS
    ] == find_spans_by_regex(text)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("pay 4111 1111 1111 1111 12 27 now", "run_on_card", "4111 1111 1111 1111"),
        ("order 12345 4111111111111111", "run_on_card", "4111111111111111"),
        ("call +1 (555) 010-0199 20250301 please", "run_on_phone", "+1 (555) 010-0199"),
        (
            "write to jo.doe [at] example [dot] org today",
            "masked_email",
            "jo.doe [at] example [dot] org",
        ),
        ("<a href='tel:555-0100-22'>", "contact_link", "tel:555-0100-22"),
        ("see https://jo:hunter2@localhost/x", "url_login", "jo:hunter2"),
        ("lives at 12B Old Mill Road, upstairs", "address", "12B Old Mill Road"),
        (
            "IBAN: DE89 3704 0044 0532 0130 00 BIC ABCDDEFF",
            "account",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("my Account No. 12-345-678.", "account", "12-345-678"),
        ("SSN 078-05-1120", "account", "078-05-1120"),
        ('DB_PASSWORD = "n0t-real!" ;', "credential", "n0t-real!"),
    ],
)
def test_detects_pii_from_context_cues(text, kind, value):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_pii_spans(text)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "see https://example.org:8080/a@b and hotel:booking",
        "IBAN DE89 3704 0044 0532 0130 01",
        "on account of 1999, the token: nothing",
        "SSN 000-12-3456, 3 Long Roads, version 1.2.3 and 1.2.3.400",
        "meet (at) noon @ the station",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "4", "4111 ", "1.", "a@", "a", "+1 ", "http://", "pwd:", "iban AA11"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    assert find_pii_spans(unit * 100_000 + " x@y.z")[-1].kind == "email"


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "plain"),
        *[(None, "😀 a@1.2.3.4, +1 (555) 010-0199.")] * 2,
    ]
    df = with_conflicting_columns(documents(spark, rows), "spans")
    actual_spans = [
        list(map(tuple, row.spans)) for row in find_personal_data(df).collect()
    ]
    assert actual_spans == [
        [],
        [],
        [],
        *[[("email", 2, 11), ("ip", 4, 11), ("phone", 13, 30)]] * 2,
    ]
    redacted_df = redact_personal_data(df)
    assert [row.text for row in redacted_df.collect()] == [
        None,
        "",
        "plain",
        *["😀 <EMAIL>, <PHONE>."] * 2,
    ]
    assert redacted_df.columns == df.columns and collect_sorted_tuples(
        redacted_df.drop("text")
    ) == collect_sorted_tuples(df.drop("text"))


def test_redaction_updates_n_chars(spark):
    rows = [(1, "jo.doe@example.org"), (2, "plain"), (3, None)]
    df = documents(spark, rows).selectExpr("*", "length(text) AS n_chars")
    assert collect_sorted_tuples(redact_personal_data(df)) == [
        (1, "<EMAIL>", 7),
        (2, "plain", 5),
        (3, None, None),
    ]


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_matches_regex(spark, data_root):
    def build_expected_row(row):
        spans = find_spans_by_regex(row["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            row["doc_id"],
            *([span[0] for span in spans].count(kind) for kind in BASE_KINDS),
            digest,
        )

    result_df = queries.personal_data(spark, str(data_root / "sf0.01"))
    rows = collect_sorted_tuples(result_df)
    assert [row[:-2] for row in rows] == sorted(
        map(build_expected_row, read_rows(data_root / "sf0.01", "documents"))
    )
    assert all(spans.count(":") == 2 * n_spans for *_, spans, n_spans in rows)
