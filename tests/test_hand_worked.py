"""Tests that compare query output on small tables with hand-computed results. All data is synthetic."""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import accumulate
from statistics import correlation, linear_regression

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import checksum, collect_sorted_tuples
from tokenloom.queries import (
    corpus,
    datasets,
    loading,
    monitoring,
    preparation,
    runs,
    samples,
    shard_files,
    tokens,
)
from tokenloom.session import ship_package
from tokenloom.sources.tables import SCHEMAS

NOON = datetime(2025, 3, 1, 12)
FIRST_LOG = "training_20250301_100000.log"
SECOND_LOG = "training_20250302_100000.log"
SOURCE_METADATA = {"tokenizer": "t", "vocab_size": 21, "eos_token_id": 3, "source": "s"}
# Token stream for dataset 1. With three tokens per sample, shuffle key 42 gives the order 3, 1, 2, 0.
STREAM = [10, 11, 12, 13, 14, 15, 3, 17, 18, 19, 20, 21]


def manifest(num_shards: int, tokens_per_shard: int) -> str:
    """Build manifest JSON that includes duplicate unknown keys, which readers must ignore."""
    sizes = {"num_shards": num_shards, "tokens_per_shard": tokens_per_shard}
    base_json = json.dumps(
        SOURCE_METADATA | sizes | {"total_tokens": num_shards * tokens_per_shard}
    )
    return base_json[:-1] + ', "x": {"a": 1, "a": 2}, "x": 0}'


TABLES = {
    "shard_blocks": [
        (1, 0, 0, STREAM[:3]),
        (1, 0, 1, STREAM[3:5]),
        (1, 1, 0, []),
        (1, 5, 0, STREAM[5:]),
        # Ten samples of 257 tokens. Shuffle key 42 gives the order 8, 5, 6, 3, 7, 1, 9, 2, 4, 0.
        (2, 0, 0, list(range(1_000))),
        (2, 1, 0, list(range(1_000, 2_570))),
        (4, 0, 0, [7] * 514),
        (5, 0, 0, [8]),
    ],
    "datasets": [
        (1, "/d/1", manifest(3, 5)),
        (2, "/d/2", '{"cut'),
        (3, "/d/3", None),
        (4, "/d/4", manifest(1, 514)),
    ],
    "read_requests": [
        *((n, 1, "token", idx, None) for n, idx in enumerate([4, 5, 11, 12, -1, None])),
        (6, 3, "token", 0, None),
        *(
            (n, 1, "range", *span)
            for n, span in enumerate([(3, 4), (-2, 4), (23, 26), (0, 0), (0, -1)], 10)
        ),
        (15, 3, "range", 0, 1),
        *((n, 2, "sample", idx, None) for n, idx in enumerate([0, -1, 33, None], 20)),
        (24, 1, "sample", 0, None),
    ]
    * 2,
    "train_runs": [
        (
            run_id,
            None,
            dataset_id,
            "other",
            20,
            15,
            2,
            1,
            1,
            3,
            5,
            42,
            1,
            f"/c/{run_id}",
            None,
            None,
        )
        for run_id, dataset_id in ((1, 1), (2, 3), (3, 9))
    ],
    "run_stages": [
        (1, 0, "a", 1, 42),
        (1, 1, "b", 2, 42),
        (3, 0, "x", 2, 1),
        (3, 1, "x", 3, 1),
    ],
    "stage_progress": [
        (1, 1, "a", 2, 3, NOON),
        (2, 1, "b", 2, 3, NOON),
        (3, 1, "c", 4, -5, NOON),
    ],
    "stored_files": [
        *((f"/c/1/{step}/progress.json", False, 1, NOON) for step in (1, 2, 40)),
        ("/c/1/3/weights", False, 1, NOON),
        *(
            (f"/d/1/hindi_shard_{suffix}.npy", False, 136, NOON)
            for suffix in ("0", "10", "2", "03", "3", "copy")
        ),
    ],
    "log_lines": [
        (1, FIRST_LOG, 1, "t INFO rank=0 step=1 loss=2.0 x", NOON),
        (1, FIRST_LOG, 2, "t INFO rank=0 step=2 loss=nan x", NOON),
        (1, FIRST_LOG, 3, "t ERROR rank=3 out of memory", NOON),
        (1, FIRST_LOG, 4, "t ERROR rank=0 peer lost", NOON),
        (1, SECOND_LOG, 1, "t INFO rank=0 step=2 loss=4.0 x", NOON),
        (2, FIRST_LOG, 1, "starting", NOON),
        (2, SECOND_LOG, 1, "t INFO rank=0 step=5 loss=1.0 x", NOON),
        (2, "training_20250230_100000.log", 1, "an impossible date", NOON),
        (1, "training_x.log", 1, "loader tokens=1,012 samples=4", NOON),
        (1, "training_x.log", 2, "loader tokens=9 samples=3", NOON),
        (
            3,
            "training_x.log",
            9,
            "2025-03-01 11:00:00 INFO rank=0 step=1 loss=9.5 tokens_per_sec=7",
            NOON,
        ),
        (
            3,
            "training_y.log",
            1,
            "2025-03-01 12:00:00 INFO rank=0 step=1 loss=nan tokens_per_sec=8",
            NOON,
        ),
        (
            3,
            "training_y.log",
            2,
            "2025-02-30 12:00:00 INFO rank=0 step=2 loss=nan tokens_per_sec=8",
            NOON,
        ),
        (3, "training_y.log", 3, "loader tokens=3 samples=1", NOON),
    ],
    "vocab": [("</s>", 3), ("a", 4), ("b", 5), ("ab", 6)],
    "corpus_docs": [
        (doc_id, "hin_Deva", "train", text, host, NOON, 0)
        for doc_id, text, host in (
            (1, "ab\tbz </s>", "h"),
            (2, "", None),
            (3, None, "h"),
            (9, "a " * 69_999, "h"),
        )
    ]
    + [
        (doc_id, "other", "train", "b " * 12, "h", NOON, 0)
        for doc_id in range(100, 1_101)
    ],
}

UNSEEN = 1 / (1_280 + 64_014)
SEVEN = 257 / (256 + 64_014)
BYTES_AND_TOKENS = [10, 0, 139_998], [5, 1, 70_000]
TOKEN_COUNTS = [
    1 + STREAM.count(token) + {7: 514, 8: 1}.get(token, 0) for token in range(2_570)
]
EXPECTED = {
    corpus.corpus_census: [
        ("hin_Deva", "train", 4, 4, 1, 1, 140_008, 140_008, 139_998),
        ("other", "train", 1_001, 1_001, 0, 0, 24_024, 24_024, 24),
    ],
    corpus.token_yield_by_host: [
        ("hin_Deva", None, 1, 1, 0, 1 / 70_006),
        ("hin_Deva", "h", 2, 70_005, 1, 70_005 / 70_006),
        ("other", "h", 1_001, 13_013, 0, 1.0),
    ],
    corpus.token_count_model: [
        (
            "hin_Deva",
            3,
            *linear_regression(*BYTES_AND_TOKENS),
            correlation(*BYTES_AND_TOKENS) ** 2,
        ),
        ("other", 1_001, None, None, None),
    ],
    tokens.document_batches: [
        ("hin_Deva", 0, 1, 9, 3, 70_006, False),
        ("other", 0, 100, 1_099, 1_000, 13_000, True),
        ("other", 1, 1_100, 1_100, 1, 13, False),
    ],
    tokens.preparation_losses: [
        ("hin_Deva", 3, 70_006, 70_006, 0, 0, 0),
        ("other", 1_001, 13_013, 13, 3_000, 1_804, 4),
    ],
    preparation.shard_spans: [
        (0, 1, 0, [6, 5, 1, 3, 3], True),
        (0, 2, 5, [3], True),
        (0, 9, 6, [4] * 9_994, True),
        *((shard, 9, 10_000 * shard, [4] * 10_000, True) for shard in range(1, 7)),
        (7, 9, 70_000, [4, 4, 4, 4, 4, 3], False),
    ],
    shard_files.reconcile_shard_files: [
        (1, 0, 136, 5, "size_differs"),
        (1, 1, None, 0, "no_file"),
        *((1, shard, 136, None, "not_loaded") for shard in (2, 3)),
        (1, 5, None, 7, "no_file"),
        (1, 10, 136, None, "not_loaded"),
        *(
            (2, 0, None, 1_000, "no_file"),
            (2, 1, None, 1_570, "no_file"),
            (4, 0, None, 514, "no_file"),
        ),
    ],
    datasets.vocab_usage: [
        (
            token,
            {3: "</s>", 4: "a", 5: "b", 6: "ab"}.get(token),
            TOKEN_COUNTS[token],
            min(TOKEN_COUNTS[token], 2),
            cumulative_count / 3_097,
        )
        for token, cumulative_count in enumerate(accumulate(TOKEN_COUNTS))
    ],
    samples.eos_per_sample: [
        *(
            (2, 256, 0, 9),
            (2, 256, 1, 1),
            (2, 1_024, 0, 1),
            (2, 1_024, 1, 1),
            (2, 2_048, 1, 1),
        ),
        (4, 256, 0, 2),
    ],
    runs.training_plan: [
        (1, 0, "a", 1, 2, 3, 0, "done"),
        (1, 1, "b", 4, 2, 3, 3, "open"),
        (3, 0, "x", 1, None, None, 1, "repeated_name"),
        (3, 1, "x", 3, None, None, 3, "repeated_name"),
    ],
    runs.data_shortfall: [
        (1, 15, 4, 4, 1, 33, 3.75),
        (2, 15, 0, 0, 0, 45, None),
        (3, 15, 0, 0, 0, 45, None),
    ],
    loading.extract_run_tokens: [
        (1, 0, 0, 5, checksum(STREAM[:5])),
        (1, 5, 0, 7, checksum(STREAM[5:])),
    ],
    monitoring.folder_tree_sizes: [
        *(("/c", 1, 4, 4, 0), ("/c/1", 2, 4, 4, 0)),
        *((f"/c/1/{step}", 3, 1, 1, 1) for step in (1, 2, 3, 40)),
        *(("/d", 1, 6, 816, 0), ("/d/1", 2, 6, 816, 816)),
    ],
    monitoring.log_step_metrics: [(3, 1, 2, "training_y.log", NOON, None, 8)],
    monitoring.dataset_drift: [
        (1, "training_x.log", 1_012, 4, 12, 4, True),
        (3, "training_y.log", 3, 1, 0, 0, False),
    ],
    samples.token_at: [
        (0, 0, 4, 14),
        (1, 5, 0, 15),
        (2, 5, 6, 21),
        *((n, None, None, None) for n in (3, 4, 5, 6)),
    ],
    samples.token_range: [
        (10, [13, 14, 15, 3]),
        (11, [20, 21, 10, 11]),
        (12, [21, *STREAM, *STREAM, 10]),
        (13, []),
        (14, None),
        (15, None),
    ],
    samples.fetch_samples: [
        (20, 0, 8, list(range(2_056, 2_313))),
        (21, 9, 0, list(range(257))),
        (22, 3, 3, list(range(771, 1_028))),
        (23, None, None, None),
        (24, None, None, None),
    ],
    samples.cut_samples: [(2, 0, list(range(2_049)), 0, 1)],
    datasets.shard_offsets: [
        (1, 0, 5, 0, 5),
        (1, 1, 0, 5, 5),
        (1, 5, 7, 5, 12),
        (2, 0, 1_000, 0, 1_000),
        (2, 1, 1_570, 1_000, 2_570),
        (4, 0, 514, 0, 514),
        (5, 0, 1, 0, 1),
    ],
    datasets.sample_capacity: [
        *((1, length, 12, 0, 12) for length in (256, 1_024, 2_048)),
        *((2, 256, 2_570, 10, 0), (2, 1_024, 2_570, 2, 520), (2, 2_048, 2_570, 1, 521)),
        *((3, length, 0, 0, 0) for length in (256, 1_024, 2_048)),
        *((4, 256, 514, 2, 0), (4, 1_024, 514, 0, 514), (4, 2_048, 514, 0, 514)),
    ],
    datasets.audit_datasets: [
        (1, 3, 12, 1, 1, 2, 1, -3, "damaged"),
        (2, 2, 2_570, *[None] * 5, "no_manifest"),
        (3, 0, 0, *[None] * 5, "no_manifest"),
        (4, 1, 514, 0, 0, 0, 0, 0, "ok"),
    ],
    datasets.shard_inventory: [
        (1, "present", 6, 816, 3, 12, 1, "damaged"),
        (2, "missing", 0, 0, 2, 2_570, None, "no_manifest"),
        (3, "missing", 0, 0, 0, 0, None, "no_manifest"),
        (4, "missing", 0, 0, 1, 514, 0, "ok"),
    ],
    datasets.next_token_baseline: [
        (2, 1_280, 1_280, -math.log(UNSEEN), -math.log(UNSEEN)),
        (4, 256, 256, -math.log(SEVEN), -math.log((256 + 100 * SEVEN) / 356)),
    ],
    shard_files.read_manifests: [
        (1, "ok", "t", 21, 3, 15, 3, 5, "s"),
        (2, "malformed", *[None] * 7),
        (3, "absent", *[None] * 7),
        (4, "ok", "t", 21, 3, 514, 1, 514, "s"),
    ],
    shard_files.write_manifest: [
        (1, "gappy", "t", 21, 3, 12, 3, None, "s"),
        (2, "uneven", None, None, None, 2_570, 2, None, None),
        (3, "no_shards", *[None] * 7),
        (4, "ok", "t", 21, 3, 514, 1, 514, "s"),
        (5, "unlisted", None, None, None, 1, 1, 1, None),
    ],
    shard_files.check_loader_stream: [
        (1, "/d/1/hindi_shard_0.npy", 0, 2, 0, 0, None),
        (1, "/d/1/hindi_shard_03.npy", 3, 2, 2, 4, "repeated_number"),
        (1, "/d/1/hindi_shard_10.npy", 10, 2, 4, 8, "moved"),
        (1, "/d/1/hindi_shard_2.npy", 2, 2, 6, 2, "moved"),
        (1, "/d/1/hindi_shard_3.npy", 3, 2, 8, 6, "repeated_number"),
        (1, "/d/1/hindi_shard_copy.npy", None, 2, 10, None, "unnumbered"),
    ],
    runs.launch_checks: [
        *(
            (1, problem)
            for problem in ("eos_differs", "tokenizer_differs", "vocab_too_small")
        ),
        *((2, problem) for problem in ("no_shards", "no_stages")),
        *(
            (3, problem)
            for problem in (
                "late_first_stage",
                "no_shards",
                "repeated_stage_name",
                "unknown_dataset",
            )
        ),
    ],
    runs.vocab_range_check: [
        (1, 12, 21, 2, 1, 10),
        (2, 0, None, 0, 0, None),
        (3, 0, None, 0, 0, None),
    ],
    runs.step_summary: [(1, 1, 3, True, 6, 1, 2), (1, 2, 1, False, 2, 0, 1)],
    runs.shard_consumption: [
        (1, 0, 5, 5, 2, 1),
        (1, 1, 0, 0, 0, None),
        (1, 5, 7, 7, 3, 1),
    ],
    runs.consumption_stats: [
        (1, "/d/1", 1, 6, 12),
        (2, "/d/2", 0, 0, 0),
        (3, "/d/3", 1, 0, 0),
        (4, "/d/4", 0, 0, 0),
    ],
    runs.stage_overlap: [(1, 0, 1, 3, 4, 3), (3, 0, 1, 0, 0, 0)],
    loading.resume_from_checkpoint: [(1, 3, 2, 1, [0])],
    loading.resumed_batches: [
        (1, 1, False, 0, 0, 3, [[19, 20]], [[20, 21]]),
        (1, 1, False, 0, 1, 3, [[13, 14]], [[14, 15]]),
        (1, 1, False, 0, 2, 3, [[3, 17]], [[17, 18]]),
        (1, 1, False, 0, 3, 4, [[10, 11]], [[11, 12]]),
        (1, 1, True, 0, 3, 3, [[10, 11]], [[11, 12]]),
    ],
    monitoring.checkpoint_audit: [
        (1, 1, "complete", False),
        (1, 2, "complete", True),
        (1, 3, "partial", False),
        (1, 4, "missing", False),
    ],
    monitoring.loss_spike_samples: [
        (1, 2, 0, 3, 0, STREAM[9:]),
        (1, 2, 1, 1, 0, STREAM[3:6]),
        (1, 2, 2, 2, 0, STREAM[6:9]),
    ],
    monitoring.loss_curve_fit: [(1, 2, 2.0, 2.0, 10.0)],
    monitoring.launch_outcomes: [
        (1, FIRST_LOG, 2, 1, 2, "out of memory", "failed", 1, 6),
        (1, SECOND_LOG, 1, 2, 2, None, "open", 0, 0),
        (2, FIRST_LOG, 0, None, None, None, "abandoned", 0, 0),
        (2, SECOND_LOG, 1, 5, 5, None, "finished", 0, 0),
    ],
    tokens.token_stream: [
        *(
            (offset, 1, offset, token, offset == 4)
            for offset, token in enumerate([6, 5, 1, 3, 3])
        ),
        (5, 2, 0, 3, True),
        *((6 + offset, 9, offset, 4, False) for offset in range(69_999)),
        (70_005, 9, 69_999, 3, True),
    ],
    tokens.sample_provenance: [
        *((0, 1, "h", 0, 0, 5), (0, 2, None, 5, 0, 1), (0, 9, "h", 6, 0, 2_043)),
        *((sample, 9, "h", 0, 2_049 * sample - 6, 2_049) for sample in range(1, 34)),
    ],
    # 32 of the 34 samples are used, including sample 0.
    tokens.document_exposure: [
        (1, 5, 5, 1, 1),
        (2, 1, 1, 1, 1),
        (9, 70_000, 32 * 2_049 - 6, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    data_dir = tmp_path_factory.mktemp("hand-worked")
    for name, rows in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.table(list(map(list, zip(*rows, strict=True))), schema=schema),
            data_dir / f"{name}.parquet",
        )
    ship_package(spark)
    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            query: pool.submit(
                lambda query: collect_sorted_tuples(query(spark, str(data_dir))), query
            )
            for query in selected_queries
        }


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(results, query):
    expected = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in EXPECTED[query]
    ]
    assert results[query].result() == expected
