"""Map rare spelling variants to frequent words at edit distance 1, using pairs of trie nodes as keys.

Each prefix is a node in the vocabulary trie, and each suffix a node in the trie of reversed words. A word emits a
(prefix, suffix) pair for every position where a code point could be deleted or inserted. Words with equal deletion
pairs differ by one substitution. If one word's deletion pair equals another's insertion pair, the first is the
second plus one code point. Node ids are collision-free, so matches need no verification.

Each pair has at most one insertion entry, plus one deletion entry per code point. Even these small groups are not
self-joined: each word needs only its neighbour count and the most frequent word.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.llm.tasks import sanitize_text
from tokenloom.llm.tries import RANGE_LETTERS, trie_paths
from tokenloom.operators.chains import resolve_chains
from tokenloom.scratch import stage
from tokenloom.settings import require_positive

# Regex character class body matching ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class VariantSettings:
    """Thresholds for vocabulary filtering and spelling variant detection.

    Attributes:
        min_length, min_count: minimum word length in code points and minimum number of occurrences.
        min_ratio: minimum ratio of a canonical form's count to its variant's count.
        range_letters: approximate maximum number of code points a task indexes at once. Does not affect the result.
    """

    min_length: int = 6
    min_count: int = 5
    min_ratio: int = 5
    range_letters: int = RANGE_LETTERS

    def __post_init__(self) -> None:
        require_positive(
            min_length=self.min_length,
            min_count=self.min_count,
            range_letters=self.range_letters,
        )
        if self.min_ratio <= 1:
            raise ValueError(
                "a form must be more frequent than its variants, so min_ratio must exceed 1"
            )


def extract_word_occurrences(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    All rows are tokenized, including duplicates, regardless of id or length. Null and empty texts yield no words.
    """
    tokens = F.regexp_extract_all(
        sanitize_text("text"), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    # explode_outer is used only to stop Spark from inferring a filter that runs the regex twice per text.
    exploded = documents.select("doc_id", F.explode_outer(tokens).alias("run"))
    words = exploded.select(
        "doc_id",
        F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"),
        "run",
    )
    return words.where(F.isnotnull("run")).drop("run")


def group_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Group spelling variants, returning one row per distinct ``word`` that meets the length and count thresholds.

    ``n`` is the word's occurrence count, and ``n_near`` its number of neighbours: words that differ by one inserted,
    deleted or substituted code point. ``form`` and ``form_n`` are the most frequent neighbour and its count, with
    ties going to the first in code-point order. Both are null unless that count is at least ``min_ratio * n``.
    ``root`` is the word reached by following ``form`` transitively.

    Null and empty words are dropped, and long words are never truncated. Empty input returns no rows. Other
    columns are ignored.
    """
    words = occurrences.select(sanitize_text("word").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stage(counts.where(F.col("n") >= settings.min_count)).where(
        F.length("word") >= settings.min_length
    )

    prefix_paths = trie_paths(vocabulary, settings.range_letters).withColumnRenamed(
        "nodes", "prefixes"
    )
    suffix_paths = trie_paths(
        vocabulary.select(F.reverse("word").alias("word")), settings.range_letters
    )
    suffix_paths = suffix_paths.select(
        F.reverse("word").alias("word"), F.col("nodes").alias("suffixes")
    )
    indexed_words = stage(
        vocabulary.join(prefix_paths.hint("merge"), "word").join(
            suffix_paths.hint("merge"), "word"
        )
    )

    neighbour_stats = stage(
        _aggregate_neighbours(_shared_node_pairs(indexed_words), settings.min_ratio)
    )
    resolved = neighbour_stats.where(F.isnotnull("form_no")).join(
        _resolve_canonical_forms(neighbour_stats, indexed_words).hint("merge"),
        "form_no",
    )
    resolved = resolved.unionByName(
        neighbour_stats.where(F.isnull("form_no")), allowMissingColumns=True
    )
    return indexed_words.join(resolved.hint("merge"), "word_no", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "zeroifnull(n_near) AS n_near",
        "form_n",
    )


def _shared_node_pairs(indexed_words: DataFrame) -> DataFrame:
    """Return each word's (prefix, suffix) pairs where both nodes are also on another word's trie path."""
    splits = indexed_words.select(
        "word_no",
        "n",
        "suffixes",
        "doubled",
        F.length("word").alias("length"),
        F.posexplode("prefixes").alias("place", "prefix"),
    )
    pairs = splits.withColumn("skips", F.explode(F.lit([False, True]))).selectExpr(
        "prefix",
        "get(suffixes, length - place - int(skips)) AS suffix",
        "skips",
        "skips AND NOT doubled[place] AS opens_run",
        "n",
        "word_no",
    )
    return pairs.where(F.isnotnull("suffix"))


def _aggregate_neighbours(pairs: DataFrame, min_ratio: int) -> DataFrame:
    """Compute ``n_near`` and ``form_no`` for each ``word_no`` with at least one neighbour."""
    window = Window.partitionBy("prefix", "suffix")
    is_deletion = F.col("skips")
    is_run_start = F.col("opens_run")
    # Deleting any letter in a run of identical letters gives the same word, so count only the first.
    n_substituted_or_shorter = (
        F.count_if(is_deletion).over(window)
        - 1
        + F.count_if(~is_deletion).over(window) * is_run_start.cast("int")
    )
    n_neighbours = F.when(is_deletion, n_substituted_or_shorter).otherwise(
        F.count_if(is_run_start).over(window)
    )
    # Words sharing a pair are all neighbours. If a word ranks first, no other word in the group can be its form.
    best = F.min(F.struct((-F.col("n")).alias("rarity"), "word_no")).over(window)
    matched = pairs.select(
        "word_no", "n", n_neighbours.alias("n_near"), best.alias("best")
    ).where("n_near > 0")
    word_stats = matched.groupBy("word_no", "n").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
    form_no = F.when(
        -F.col("best.rarity") >= min_ratio * F.col("n"), F.col("best.word_no")
    )
    return word_stats.select("word_no", "n_near", form_no.alias("form_no"))


def _resolve_canonical_forms(
    neighbour_stats: DataFrame, indexed_words: DataFrame
) -> DataFrame:
    """Resolve ``form``, ``form_n`` and ``root`` for each ``form_no``.

    Counts grow geometrically along a chain, so chains are short.
    """
    form_ids = neighbour_stats.select(F.col("form_no").alias("word_no")).dropna()
    edges = neighbour_stats.join(
        form_ids.hint("merge"), "word_no", "left_semi"
    ).selectExpr("word_no AS node", "form_no AS next")
    form_lookup = indexed_words.selectExpr(
        "word_no AS node", "word AS form", "n AS form_n"
    )
    root_lookup = indexed_words.selectExpr("word_no AS end", "word AS root")
    resolved = (
        resolve_chains(edges)
        .join(form_lookup.hint("merge"), "node")
        .join(root_lookup.hint("merge"), "end")
    )
    return resolved.selectExpr("node AS form_no", "form", "form_n", "root")
