"""Weighted vocabulary and term matching for URL filtering."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms for which a single match indicates pornography, gambling, drug spam or piracy.
STRICT_TERMS = (
    "porn",
    "porno",
    "pornstar",
    "xxx",
    "xvideos",
    "xnxx",
    "xhamster",
    "hentai",
    "camgirl",
    "camgirls",
    "sexcam",
    "sexcams",
    "livesex",
    "sexchat",
    "escorts",
    "milf",
    "gangbang",
    "blowjob",
    "bukkake",
    "upskirt",
    "casino",
    "casinos",
    "sportsbook",
    "pokies",
    "freespins",
    "slotgacor",
    "togel",
    "viagra",
    "cialis",
    "levitra",
    "kamagra",
    "warez",
    "keygen",
    "serialz",
    "nulled",
)

# Strict terms that never occur inside benign words. Host names concatenate words, so these match as substrings there.
SUBSTRING_TERMS = (
    "porn",
    "xvideos",
    "xnxx",
    "xhamster",
    "hentai",
    "camgirl",
    "gangbang",
    "blowjob",
    "casino",
    "freespins",
    "slotgacor",
    "viagra",
    "kamagra",
)

# Terms that benign sites also use, weighted by how suspicious they are.
SOFT_TERMS = {
    "adult": 1.5,
    "sex": 1.5,
    "sexy": 1.5,
    "nude": 1.5,
    "nudes": 2.0,
    "naked": 1.5,
    "erotic": 2.0,
    "fetish": 2.0,
    "escort": 1.5,
    "hookup": 1.5,
    "nsfw": 2.0,
    "hardcore": 1.0,
    "uncensored": 1.0,
    "webcam": 1.0,
    "cams": 1.0,
    "dating": 1.0,
    "singles": 0.5,
    "girls": 0.5,
    "babes": 1.0,
    "hot": 0.5,
    "bet": 1.5,
    "bets": 1.5,
    "betting": 1.5,
    "gambling": 1.5,
    "bookmaker": 1.5,
    "poker": 1.5,
    "slots": 1.5,
    "roulette": 1.5,
    "blackjack": 1.5,
    "baccarat": 1.5,
    "jackpot": 1.5,
    "bingo": 1.0,
    "lottery": 1.0,
    "odds": 1.0,
    "bonus": 1.0,
    "deposit": 0.5,
    "prize": 1.0,
    "giveaway": 1.0,
    "win": 0.5,
    "pills": 1.5,
    "pharmacy": 1.0,
    "meds": 1.0,
    "steroids": 1.5,
    "xanax": 2.0,
    "tramadol": 2.0,
    "enlargement": 1.0,
    "replica": 1.5,
    "knockoff": 1.5,
    "counterfeit": 1.0,
    "fake": 1.0,
    "outlet": 0.5,
    "payday": 1.5,
    "loans": 1.0,
    "forex": 1.0,
    "airdrop": 1.0,
    "cash": 0.5,
    "earn": 0.5,
    "instant": 0.5,
    "crack": 1.5,
    "cracked": 1.5,
    "torrent": 1.5,
    "torrents": 1.5,
    "pirate": 1.0,
    "cheats": 1.0,
    "download": 0.5,
    "spam": 1.5,
    "backlinks": 1.5,
    "followers": 1.0,
    "popunder": 2.0,
    "ads": 1.0,
    "click": 1.0,
    "track": 1.0,
    "free": 0.5,
    "cheap": 0.5,
    "discount": 0.5,
    "buy": 0.5,
}

# Every task holds the Aho-Corasick automaton in memory, at a cost of tens of bytes per byte of term text.
MAX_TERM_BYTES = 2 << 20

_URL_PARTS_PATTERN = re.compile(r"(?:.*?://([^/?#]*))?([^?#]*)(.*)", re.DOTALL)


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase filter terms. A URL is blocked by one strict term, or by distinct soft terms meeting both minimums.

    Attributes:
        glued: terms that also match as substrings of the host, regardless of word boundaries.
        part_weights: soft term multipliers for the host, the path, and the query or fragment. The host is the
            strongest signal, since a site chooses its name while its pages may cover any topic.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    glued: Sequence[str] = SUBSTRING_TERMS
    part_weights: tuple[float, float, float] = (1.0, 0.5, 0.25)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def __post_init__(self) -> None:
        _validate_terms_size(
            sum(len(term.encode()) for term in (*self.strict, *self.soft))
        )

    @classmethod
    def from_table(cls, terms: DataFrame, **settings: object) -> UrlVocabulary:
        """Build a vocabulary from a DataFrame with ``term``, ``strict``, ``weight`` and ``glued`` columns.

        Null and empty terms are dropped, and a null weight defaults to 1. Duplicate terms take each column's maximum.
        """
        max_exprs = (F.max(name).alias(name) for name in ("strict", "weight", "glued"))
        deduplicated = (
            terms.where("term <> ''")
            .groupBy(F.lower("term").alias("term"))
            .agg(*max_exprs)
            .fillna(1, "weight")
        )
        _validate_terms_size(
            deduplicated.agg(F.zeroifnull(F.sum(F.octet_length("term")))).first()[0]
        )
        rows = deduplicated.collect()
        soft_terms = {row.term: float(row.weight) for row in rows if not row.strict}
        return cls(
            [row.term for row in rows if row.strict],
            soft_terms,
            [row.term for row in rows if row.glued],
            **settings,
        )

    def judge(self, url: str) -> tuple[bool, list[str], list[str], float]:
        """Return whether the URL is rejected, its distinct strict and soft matches, and the total soft weight."""
        multipliers = {}
        for part_idx, part in enumerate(_URL_PARTS_PATTERN.match(url).groups("")):
            for term in self._terms_in(unquote(part).lower(), is_host=part_idx == 0):
                multipliers[term] = max(
                    multipliers.get(term, 0), self.part_weights[part_idx]
                )
        strict_hits = sorted(set(multipliers) & self._strict)
        soft_hits = sorted(set(multipliers) - self._strict)
        soft_weight = float(
            sum(self.soft[term] * multipliers[term] for term in soft_hits)
        )
        rejected = bool(strict_hits) or (
            len(soft_hits) >= self.min_soft_terms
            and soft_weight >= self.min_soft_weight
        )
        return rejected, strict_hits, soft_hits, soft_weight

    @cached_property
    def _strict(self) -> frozenset[str]:
        return frozenset(self.strict)

    @cached_property
    def _glued(self) -> frozenset[str]:
        return frozenset(self.glued)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton

    def _terms_in(self, text: str, is_host: bool) -> Iterator[str]:
        """Yield host substring matches, and terms in runs of adjacent matches that start and end at word boundaries."""
        candidates, ends, starts = [], set(), set()
        for last_idx, term in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            start = last_idx + 1 - len(term)
            if is_host and term in self._glued:
                yield term
            if start in ends or not text[max(start - 1, 0) : start].isalpha():
                candidates.append((start, last_idx + 1, term))
                ends.add(last_idx + 1)
        for start, end, term in reversed(candidates):
            if end in starts or not text[end : end + 1].isalpha():
                starts.add(start)
                yield term


def _validate_terms_size(n_bytes: int) -> None:
    if n_bytes > MAX_TERM_BYTES:
        raise ValueError(
            f"the terms have {n_bytes:,} bytes, more than {MAX_TERM_BYTES:,}; give sites as rules instead"
        )
