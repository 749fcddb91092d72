"""Tests for core operators: running totals, span splitting and lookup, range explosion, and chain resolution."""

from __future__ import annotations

from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import LARGE_DATA_CONF, session_settings, collect_sorted_tuples
from tokenloom.operators.chains import resolve_chains
from tokenloom.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    EXPANSION_CHUNK,
    explode_range,
    fits_broadcast,
)
from tokenloom.operators.running import (
    integer_buckets,
    running_totals,
    running_totals_by_any_key,
)
from tokenloom.operators.spans import split_spans, locate
from tokenloom.sources.tables import create_literal_df

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)

# Keys clustered around bucket boundaries and at both ends of the 64-bit range.
keys = st.builds(
    int.__add__,
    st.sampled_from([-(2**63) + 3, -(2**16), 0, 2**16, 2**40, 2**63 - 4]),
    st.integers(-3, 3),
)


@few_examples
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("ab"), keys), st.integers(0, 2**40), min_size=15
    ),
    st.integers(1, 5),
)
def test_running_totals_match_sequential_sum_for_any_partitioning(
    spark, weights, n_partitions
):
    rows = [
        {"g": group, "k": key, "w": weight} for (group, key), weight in weights.items()
    ]
    df = create_literal_df(spark, rows, "g string, k bigint, w bigint").repartition(
        n_partitions
    )
    with session_settings(spark, LARGE_DATA_CONF):
        totals_df = running_totals(
            df,
            group=["g"],
            order=["k"],
            buckets=integer_buckets("k"),
            before={"sum": "w"},
            totals={"all": "sum"},
        )

    def sum_weights(group, upper_bound=2**63):
        return sum(
            weight
            for (g, key), weight in weights.items()
            if g == group and key < upper_bound
        )

    assert collect_sorted_tuples(totals_df) == [
        (g, k, w, sum_weights(g, k), sum_weights(g))
        for (g, k), w in sorted(weights.items())
    ]


def test_running_totals_by_string_key_across_range_partitions(spark, as_if_large):
    words_df = spark.range(2_000).selectExpr(
        "id % 3 = 0 AS g", "CAST(id AS STRING) AS word"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = collect_sorted_tuples(
            running_totals_by_any_key(
                words_df, group=["g"], order=["word"], before={"n": 1}
            )
        )
    for group in (False, True):
        row_numbers = [n for g, _, n in numbered_rows if g == group]
        assert row_numbers == list(range(len(row_numbers)))


@few_examples
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=12), min_size=5),
    st.integers(1, 7),
    st.sampled_from([0, 2**40]),
)
def test_split_spans_respects_unit_boundaries_and_preserves_tokens(
    spark, arrays, width, base_offset
):
    starts = accumulate(map(len, arrays), initial=base_offset)
    rows = [
        {"start": start, "n_tokens": len(ids), "ids": ids}
        for start, ids in zip(starts, arrays)
    ]
    spans_df = create_literal_df(
        spark, rows, "start bigint, n_tokens bigint, ids array<int>"
    )
    segments = collect_sorted_tuples(
        split_spans(spans_df, width, "unit").select("start", "n_tokens", "unit", "ids")
    )
    assert [token for *_, ids in segments for token in ids] == [
        token for ids in arrays for token in ids
    ]
    assert all(
        len(ids) == n and start // width == (start + n - 1) // width == unit
        for start, n, unit, ids in segments
    )


@few_examples
@given(
    st.lists(st.integers(0, 3_000), min_size=5, max_size=12),
    st.lists(
        st.tuples(st.integers(0, 9_000), st.integers(0, 4_000)), min_size=8, unique=True
    ),
)
def test_locate_finds_every_overlap_once(spark, lengths, requested_ranges):
    spans = list(zip(accumulate(lengths, initial=0), lengths))
    index_df = spark.createDataFrame(
        [(0, *span) for span in spans], "s int, start bigint, n_tokens bigint"
    )
    ranges_df = spark.createDataFrame(
        [(0, *r) for r in requested_ranges],
        "s int, range_start bigint, range_tokens bigint",
    )
    overlaps = [
        (
            range_start,
            length,
            max(range_start, start),
            min(range_start + length, start + n) - max(range_start, start),
        )
        for range_start, length in requested_ranges
        for start, n in spans
    ]
    result_df = locate(ranges_df, index_df, ["s"]).select(
        "range_start", "range_tokens", "start", "n_tokens"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        overlap for overlap in overlaps if overlap[3] > 0
    )


def test_explode_range_distributes_long_range_across_tasks(spark):
    end = 9 * EXPANSION_CHUNK + 5
    exploded_df = explode_range(spark.range(1), 3, end, "value").withColumn(
        "task", F.spark_partition_id()
    )
    stats_df = exploded_df.agg(
        F.count("*"), F.count_distinct("value"), F.min("value"), F.max("value")
    )
    assert tuple(stats_df.first()) == (end - 3, end - 3, 3, end - 1)
    assert exploded_df.select("task").distinct().count() >= 8


def test_fits_broadcast_accounts_for_string_and_array_sizes(spark):
    df = spark.range(10).selectExpr(
        "id", "repeat('x', 200) AS text", "sequence(1, 50) AS ids"
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert [fits_broadcast(df.select(name)) for name in df.columns] == [
            True,
            False,
            False,
        ]


def test_resolve_chains_handles_long_chain_and_returns_null_for_cycles(spark):
    edges = [(n, n - 1 if n else None, 1) for n in range(300)] + [
        (-1, -2, 1),
        (-2, -1, 1),
        (-3, -1, 1),
        (-4, -4, 1),
    ]
    resolved_df = resolve_chains(
        spark.createDataFrame(edges, "node bigint, next bigint, hops bigint"),
        sums=["hops"],
    )
    assert collect_sorted_tuples(resolved_df) == [
        (n, None, None) for n in range(-4, 0)
    ] + [(n, 0, n + 1) for n in range(300)]
