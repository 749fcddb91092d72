"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass over the text finds the anchors: at signs, URL schemes, keywords that precede an
identifier, and the leading characters of numbers. A dedicated parser then expands each anchor to the
boundaries of a candidate value and validates it. Parsers only inspect text around an anchor and never rescan
text they have consumed, so the running time is linear in the text length.

| Kind | Anchor | Value |
| --- | --- | --- |
| `email` | `@` | local part and a domain of two or more labels |
| `ip` | digit, dot, digit | four dot-separated octets, each at most 255 |
| `card` | digit | 14 to 19 digits, with single spaces or hyphens, that pass the Luhn check |
| `phone` | `+` and a digit | 10 to 15 digits, with spaces, parentheses, dots or hyphens |
| `run_on_card`, `run_on_phone` | issuer prefix, `+` | card or phone number directly adjacent to another number |
| `masked_email` | `[at]`, `(at)` | email address obfuscated to evade scrapers |
| `contact_link` | `tel:`, `sms:`, `skype:` | number or handle after the scheme |
| `url_login` | `https://` and other schemes | username and password before a host |
| `address` | `Street`, `Road`, ... | house number, capitalized street name and street suffix |
| `account` | `IBAN`, `account`, `SSN`, ... | identifier in the keyword's format, with a valid checksum if it has one |
| `credential` | `password`, `token`, ... | value assigned to the keyword, unless it is purely alphabetic |
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.tasks import apply_to_texts, unique_column_name

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXTUAL_KINDS = (
    "masked_email",
    "contact_link",
    "url_login",
    "address",
    "account",
    "credential",
)
KINDS = (*BASE_KINDS, "run_on_card", "run_on_phone", *CONTEXTUAL_KINDS)

# Two-digit card number prefixes of the major issuers.
CARD_PREFIXES = (*range(22, 28), 34, 35, 37, *range(40, 56), 60, 62, 64, 65)

# Keyword anchors. All except the street suffixes also match in capitalized, title-case and uppercase form.
MASKED_AT_SIGNS = ("[at]", "(at)", "{at}")
CONTACT_SCHEMES = ("tel:", "sms:", "callto:", "skype:")
URL_SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "sftp://",
    "ssh://",
    "mysql://",
    "postgres://",
    "postgresql://",
)
STREET_KINDS = (
    "Street",
    "St.",
    "Avenue",
    "Ave.",
    "Road",
    "Rd.",
    "Boulevard",
    "Blvd.",
    "Lane",
    "Drive",
)
ACCOUNT_CUES = ("account", "acct", "a/c", "customer id", "member id", "passport")
SOCIAL_SECURITY_CUES = ("ssn", "social security")
CREDENTIAL_CUES = (
    "password",
    "passwd",
    "pwd",
    "token",
    "secret",
    "api_key",
    "api key",
    "apikey",
)

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)

# Patterns for the text after an anchor. They are always matched at a fixed position, never searched for.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MASKED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[({](?i:dot)[\])}] ?)[A-Za-z0-9-]++)++"
)
_IPV4_TRAILING_OCTETS = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_CARD_LAYOUT = re.compile(
    r"(?<![0-9])(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
)
_NEXT_GROUP = re.compile(r"[0-9][ -][0-9]")
_PHONE_LAYOUT = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){9,14}(?=\.? )")
_PHONE_CHARS = re.compile(r"[ ().0-9-]*+")
_HANDLE = re.compile(r"\+?\w++(?:[.-]\w++)*+")
_LOGIN = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@\w)")
_NUMBER_LABEL = re.compile(r"\.?(?i: ?(?:number|no\.?|id|#))?(?: is)?[ :=#]{1,4}")
_ACCOUNT_NUMBER = re.compile(r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,33}+(?!\w)")
_SOCIAL_SECURITY_NUMBER = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?!\w)"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+")
_ASSIGNED_VALUE = re.compile(r"""["']? ?[:=] ?["']?([^\s"',;&<>]{6,}+)""")
# Pattern for the text before a street suffix, and the maximum number of characters to look back.
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?,?(?: [A-Z][\w'-]*+| [0-9]+(?:st|nd|rd|th)){1,3} \Z"
)
_ADDRESS_LOOKBACK_CHARS = 80

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A half-open code point range ``[start, end)``. ``kind`` is None for text a parser consumed but rejected."""

    kind: str | None
    start: int
    end: int


# Arguments: the text, the anchor's start and end offsets, and the offset up to which the parser has consumed the text.
Parser = Callable[[str, int, int, int], Span | None]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of every PII match in the full ``text``.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then in ``KINDS`` order;
    spans of different kinds may overlap. Rows are processed independently, so duplicate rows and null ids get no
    special handling, and empty input returns no rows. Null and empty texts have no spans. An existing ``spans``
    column is replaced, and all other columns are preserved.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text) for text in texts.to_pylist()], _SPANS_ARROW_TYPE
        )

    return_type = "array<struct<kind: string, start: int, end: int>>"
    return documents.withColumn(
        "spans",
        apply_to_texts(documents.sparkSession, detect_batch, return_type, "text"),
    )


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's kind. Null texts and texts without PII are unchanged.
    All rows and other columns are preserved, except that an integer ``n_chars`` column is adjusted by the change
    in text length.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_redact_text, texts.to_pylist()), pa.string())

    redacted_col = unique_column_name(documents, "redacted")
    updates = {"text": F.coalesce(redacted_col, "text")}
    if dict(documents.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.col("n_chars") + F.zeroifnull(
            F.length(redacted_col) - F.length("text")
        )
    redacted = documents.withColumn(
        redacted_col,
        apply_to_texts(documents.sparkSession, redact_batch, "string", "text"),
    )
    return redacted.withColumns(updates).drop(redacted_col)


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text, sorted by start offset and then in ``KINDS`` order."""
    spans, parser_offsets = [], defaultdict(int)
    for last_index, (length, parser) in _build_anchor_automaton().iter(text):
        start = last_index + 1 - length
        if start >= parser_offsets[parser] and (
            span := parser(text, start, last_index + 1, parser_offsets[parser])
        ):
            parser_offsets[parser] = span.end
            if span.kind:
                spans.append(span)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _redact_text(text: str) -> str | None:
    segments, offset = [], 0
    for span in find_pii_spans(text):
        if span.start >= offset:
            segments += text[offset : span.start], f"<{span.kind.upper()}>"
        offset = max(offset, span.end)
    return "".join([*segments, text[offset:]]) if segments else None


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    anchors_by_parser: dict[Parser, Iterable[str]] = {
        _parse_email: ["@"],
        _parse_ip: [
            f"{before}.{after}" for before in string.digits for after in string.digits
        ],
        _parse_card: string.digits,
        _parse_phone: [f"+{digit}" for digit in string.digits],
        _parse_run_on_card: map(str, CARD_PREFIXES),
        _parse_run_on_phone: ["+"],
        _parse_masked_email: _case_variants(MASKED_AT_SIGNS),
        _parse_contact_link: _case_variants(CONTACT_SCHEMES),
        _parse_url_login: _case_variants(URL_SCHEMES),
        _address: STREET_KINDS,
        _parse_iban: _case_variants(["iban"]),
        _parse_account: _case_variants(ACCOUNT_CUES),
        _parse_social_security: _case_variants(SOCIAL_SECURITY_CUES),
        _parse_credential: _case_variants(CREDENTIAL_CUES),
    }
    automaton = ahocorasick.Automaton()
    for parser, anchors in anchors_by_parser.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), parser))
    automaton.make_automaton()
    return automaton


def _case_variants(keywords: Iterable[str]) -> list[str]:
    return [
        to_case(keyword)
        for keyword in keywords
        for to_case in (str.lower, str.capitalize, str.title, str.upper)
    ]


def _find_run_start(
    text: str, end: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _is_word_start(text: str, start: int) -> bool:
    return start == 0 or not text[start - 1].isalnum()


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in _DIGITS]


def _parse_email(text: str, start: int, end: int, floor: int) -> Span | None:
    local_start = _find_run_start(text, start, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        Span("email", local_start, domain.end())
        if domain and local_start < start
        else None
    )


def _parse_masked_email(text: str, start: int, end: int, floor: int) -> Span | None:
    local_end = start - text.endswith(" ", floor, start)
    local_start = _find_run_start(text, local_end, floor, _EMAIL_LOCAL_CHARS)
    domain = _MASKED_DOMAIN.match(text, end)
    return (
        Span("masked_email", local_start, domain.end())
        if domain and local_start < local_end
        else None
    )


def _parse_ip(text: str, start: int, end: int, floor: int) -> Span | None:
    trailing_octets = _IPV4_TRAILING_OCTETS.match(text, start + 1)
    if not trailing_octets:
        return None
    ip_start = _find_run_start(text, start, floor, _DIGITS)
    octets = (
        octet.lstrip("0") for octet in text[ip_start : trailing_octets.end()].split(".")
    )
    is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return Span("ip" if is_valid else None, ip_start, trailing_octets.end())


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_card(text: str, start: int, end: int, floor: int) -> Span:
    match = _DIGIT_GROUPS.match(text, start)
    return Span("card" if _is_card(match[0]) else None, *match.span())


def _parse_run_on_card(text: str, start: int, end: int, floor: int) -> Span | None:
    match = _CARD_LAYOUT.match(text, start)
    has_adjacent_digits = match and (
        _NEXT_GROUP.match(text, max(start - 2, 0))
        or _NEXT_GROUP.match(text, match.end() - 1)
    )
    return (
        Span("run_on_card", *match.span())
        if has_adjacent_digits and _is_card(match[0])
        else None
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> Span:
    suffix = _PHONE_CHARS.match(text, end)[0].rstrip(" ().-")
    return Span(
        "phone" if 10 <= 1 + len(_extract_digits(suffix)) <= 15 else None,
        start,
        end + len(suffix),
    )


def _parse_run_on_phone(text: str, start: int, end: int, floor: int) -> Span | None:
    match = len(
        _extract_digits(_PHONE_CHARS.match(text, end)[0])
    ) > 15 and _PHONE_LAYOUT.match(text, end)
    return Span("run_on_phone", start, match.end()) if match else None


def _parse_contact_link(text: str, start: int, end: int, floor: int) -> Span | None:
    handle = _is_word_start(text, start) and _HANDLE.match(text, end)
    return (
        Span("contact_link", start, handle.end())
        if handle and len(handle[0]) >= 6
        else None
    )


def _parse_url_login(text: str, start: int, end: int, floor: int) -> Span | None:
    login = _LOGIN.match(text, end)
    return Span("url_login", *login.span()) if login else None


def _address(text: str, start: int, end: int, floor: int) -> Span | None:
    match = _HOUSE_NUMBER_AND_STREET.search(
        text, max(floor, start - _ADDRESS_LOOKBACK_CHARS), start
    )
    return (
        Span("address", match.start(), end)
        if match and not text[end : end + 1].isalnum()
        else None
    )


def _match_labeled_value(
    value_pattern: re.Pattern, text: str, start: int, end: int
) -> re.Match | None:
    label = _is_word_start(text, start) and _NUMBER_LABEL.match(text, end)
    return value_pattern.match(text, label.end()) if label else None


def _parse_account(text: str, start: int, end: int, floor: int) -> Span | None:
    match = _match_labeled_value(_ACCOUNT_NUMBER, text, start, end)
    return Span("account", *match.span()) if match else None


def _parse_social_security(text: str, start: int, end: int, floor: int) -> Span | None:
    match = _match_labeled_value(_SOCIAL_SECURITY_NUMBER, text, start, end)
    return Span("account", *match.span()) if match else None


def _parse_iban(text: str, start: int, end: int, floor: int) -> Span | None:
    """Parse an IBAN, dropping trailing groups until the checksum is valid, since uppercase text may follow it."""
    match = _match_labeled_value(_IBAN, text, start, end)
    groups = match[0].split(" ") if match else []
    while len(candidate := "".join(groups)) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in candidate[4:] + candidate[:4]))
            % 97
            == 1
        ):
            return Span("account", match.start(), match.start() + len(" ".join(groups)))
        groups.pop()
    return None


def _parse_credential(text: str, start: int, end: int, floor: int) -> Span | None:
    match = _is_word_start(text, start) and _ASSIGNED_VALUE.match(text, end)
    if not match:
        return None
    return Span(
        None if match[1].rstrip(".!?").isalpha() else "credential", *match.span(1)
    )
