"""Prune rows of a large table that cannot match a join, before they are read or shuffled.

Both the pushdown filter and the Bloom filter allow false positives, so the join itself is still required.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import Number, as_long
from tokenloom.operators.joins import broadcast_limit, row_bytes

MAX_LISTED_KEYS = 4_096
# Kept small because every scanned row is checked against these ranges sequentially.
MAX_KEY_RANGES = 32
_CELL_BITS = 12

# Four keys per 64-bit word and four bits per key give a false positive rate of 1 in 190.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
MAX_FILTER_WORDS = 1 << 22


def build_pushdown_filter(
    wanted: DataFrame, keys: Sequence[str], weight: Number = 1
) -> tuple[Column, int]:
    """Build a predicate on integer ``keys`` that lets a scan skip files, row groups and pages.

    Uses an ``IN`` list of each key's values in ``wanted``. Above ``MAX_LISTED_KEYS``, it falls back to at most
    ``MAX_KEY_RANGES`` covering ranges that exclude the widest gaps.
    Also returns the total ``weight`` of the rows with non-null keys, computed in the same pass.
    """
    non_null = wanted.dropna(subset=list(keys))
    total = F.sum(as_long(weight)).alias("total")
    key_rows = non_null.groupBy(*keys).agg(total).take(MAX_LISTED_KEYS + 1)
    if not key_rows:
        return F.lit(False), 0
    if len(key_rows) > MAX_LISTED_KEYS:
        bounds = non_null.agg(
            total, *(F.array(F.min(key), F.max(key)).alias(key) for key in keys)
        ).first()
        return (
            F.expr(
                " AND ".join(
                    f"({_covering_ranges(non_null, key, *bounds[key])})" for key in keys
                )
            ),
            bounds.total,
        )
    in_lists = {
        key: ", ".join(f"{value}L" for value in sorted({row[key] for row in key_rows}))
        for key in keys
    }
    return F.expr(" AND ".join(f"{key} IN ({in_lists[key]})" for key in keys)), sum(
        row.total for row in key_rows
    )


def _covering_ranges(df: DataFrame, key: str, least: int, greatest: int) -> str:
    """Build a SQL range predicate covering every value of ``key``.

    Gaps are found from the min and max of a few thousand equal-width buckets, to avoid collecting the keys.
    """
    bucket = F.shiftright(
        as_long(key), max((greatest - least).bit_length() - _CELL_BITS, 0)
    )
    _, lows, highs = zip(
        *sorted(df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()), strict=True
    )
    gaps = {i: lows[i] - highs[i - 1] - 1 for i in range(1, len(lows))}
    edges = [
        0,
        *sorted(nlargest(MAX_KEY_RANGES - 1, filter(gaps.get, gaps), key=gaps.get)),
        len(lows),
    ]
    return " OR ".join(
        f"{key} >= {lows[start]}L AND {key} <= {highs[end - 1]}L"
        for start, end in pairwise(edges)
    )


def mark_probable_matches(
    df: DataFrame, key_hash: Column, build_hashes: DataFrame, name: str
) -> DataFrame:
    """Add a column ``name`` flagging rows whose 64-bit ``key_hash`` is in ``build_hashes``, with few false positives.

    ``build_hashes`` has one column and is read twice. It populates a blocked Bloom filter (all bits of a key in one
    word), stored as a table of at most ``MAX_FILTER_WORDS`` rows. More keys only raise the false positive rate.
    """
    hashes = F.col(build_hashes.columns[0])
    n_keys = build_hashes.agg(F.approx_count_distinct(hashes)).first()[0]
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    bits_col = f"{name}_bits"

    def get_word_index(hash_col: Column) -> Column:
        return F.shiftrightunsigned(hash_col, 6 * BITS_PER_KEY) % n_words

    def build_bitmask(hash_col: Column) -> Column:
        bit_positions = (
            F.shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_KEY)
        )
        single_bits = (
            F.call_function("shiftleft", as_long(1), position)
            for position in bit_positions
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), single_bits)

    words = build_hashes.groupBy(get_word_index(hashes).alias(name)).agg(
        F.bit_or(build_bitmask(hashes)).alias(bits_col)
    )
    probed = df.withColumn(name, get_word_index(key_hash)).join(
        F.broadcast(words), name, "left"
    )
    key_mask = build_bitmask(key_hash)
    return probed.withColumn(
        name, F.zeroifnull(bits_col).bitwiseAND(key_mask) == key_mask
    ).drop(bits_col)


def pruned_join(
    table: DataFrame, wanted: DataFrame, keys: Sequence[str], stored_by: Sequence[str]
) -> DataFrame:
    """Inner-join a wide table to materialized ``wanted`` rows on integer keys, pruning non-matching rows early.

    A filter on the ``stored_by`` keys is pushed down to the scan. ``wanted`` is broadcast if it fits; otherwise the
    table is prefiltered with ``mark_probable_matches`` before the shuffle. Spark's own runtime filter does not apply
    here: by default it is only built from a join side smaller than 10 MB.
    """
    condition, n_bytes = build_pushdown_filter(wanted, stored_by, row_bytes(wanted))
    table = table.where(condition)
    if n_bytes <= broadcast_limit(table.sparkSession):
        return table.join(F.broadcast(wanted), list(keys))
    key_hash = F.xxhash64(*map(as_long, keys))
    candidates = mark_probable_matches(
        table, key_hash, wanted.select(key_hash.alias("hash")), "_likely"
    ).where("_likely")
    return candidates.drop("_likely").join(wanted.hint("merge"), list(keys))
