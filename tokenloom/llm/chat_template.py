"""Chat template for serializing turns to a single string and parsing them back.

A turn is formatted as ``<opening>role<separator>text<closing>``. A control string inside a role or text is escaped by
inserting a backslash after its first character. If backslashes are already present there, one more is added, so
escaping is always reversible. Text without control strings is unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import groupby, product

from pyspark.sql import Column
from pyspark.sql import functions as F

_BACKSLASH = re.escape("\\")


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn.

    Attributes:
        closing: end-of-turn marker, which represents the tokenizer's EOS token.
        reserved: control strings of other templates and tokenizers, which are also escaped.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        controls = self.controls
        if any(len(control) < 2 or "\\" in control for control in controls) or len(
            set(controls)
        ) < len(controls):
            raise ValueError(
                "control strings must be distinct, with two characters or more and no backslash"
            )
        for outer, inner in product(controls, repeat=2):
            suffixes = (outer[offset:] for offset in range(outer == inner, len(outer)))
            if any(
                suffix.startswith(inner) or inner.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"{inner} can begin inside {outer}, so a text could forge it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column | str) -> Column:
        """Escape every control string in the text."""
        return F.regexp_replace(text, self._control_starts(""), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(
            text, f"({self._control_starts(_BACKSLASH)}){_BACKSLASH}", "$1"
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn_text: Column) -> Column:
            fields = F.split(
                F.substr(turn_text, F.lit(len(self.opening) + 1)),
                re.escape(self.separator),
            )
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def _control_starts(self, followed_by: str) -> str:
        """Build a regex matching the first character of a control string, allowing any number of backslashes after it."""
        by_first_char = groupby(sorted(self.controls), key=lambda control: control[0])
        suffixes = {
            char: "|".join(re.escape(control[1:]) for control in controls)
            for char, controls in by_first_char
        }
        return "|".join(
            f"{re.escape(char)}(?={followed_by}{_BACKSLASH}*+(?:{suffix}))"
            for char, suffix in suffixes.items()
        )
