"""Synthetic edge cases for every standard table, including intentionally malformed input."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import npy_bytes
from tokenloom.sources.tables import SCHEMAS

MAX_LONG = 2**63 - 1
# 02:30 on this date falls in the DST gap of the test session's time zone.
BASE_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

# Pairs of (file content, expected validation status).
UPLOAD_CASES = [
    (npy_bytes(range(3_000)), "ok"),
    (npy_bytes([1, 2, 65_535], "<u2"), "ok"),
    (npy_bytes([0, 2**31 - 1], "<i8") + b"trailing", "ok"),
    (npy_bytes([]), "ok"),
    (
        b"\x93NUMPY\x01\x00\x35\x00{'shape': (1,), 'fortran_order': True,'descr':'<i4'}\n\x07\x00\x00\x00",
        "ok",
    ),
    (b"", "bad_header"),
    (b"\x93NUMPY\x01\x00", "bad_header"),
    (npy_bytes([1])[:100], "bad_header"),
    (npy_bytes([1]).replace(b"\x01\x00v", b"\x02\x00v"), "bad_header"),
    (npy_bytes([1]).replace(b"'shape'", b"'sizes'"), "bad_header"),
    (npy_bytes([[1, 2]]), "bad_layout"),
    (npy_bytes(5), "bad_layout"),
    (npy_bytes([1], ">u4"), "bad_layout"),
    (npy_bytes([1.0, 2.0], "<f4")[:-1], "bad_layout"),
    (npy_bytes([2**31, 2])[:-1], "truncated"),
    (npy_bytes([2**31]), "bad_id"),
    (npy_bytes([4, -1], "<i4"), "bad_id"),
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the standard tables from ``source_dir``, adding the edge cases and randomizing the row order."""
    edge_cases = {
        "corpus_docs": _corpus_docs(),
        "corpus_lines": _corpus_lines(),
        "documents": [
            (-5, None),
            (-4, ""),
            (-3, " \r\n\t"),
            (MAX_LONG, "a b c\x0bd  e\n"),
        ],
        "vocab": [("\U0001d11e", 70_000), ("two words", 70_001)],
        "datasets": _datasets(),
        "shard_blocks": _shard_blocks(),
        "shard_uploads": _shard_uploads(),
        "read_requests": _read_requests(),
        "train_runs": _train_runs(),
        "run_stages": _run_stages(),
        "stage_progress": _stage_progress(),
        "log_lines": _log_lines(),
        "stored_files": _stored_files(),
    }
    for name in SCHEMAS:
        original = pq.read_table(source_dir / f"{name}.parquet")
        rows = original.to_pylist() + [
            dict(zip(original.column_names, row, strict=False))
            for row in edge_cases[name]
        ]
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target_dir / f"{name}.parquet"
        )


def _corpus_docs() -> list[tuple]:
    texts = [
        None,
        "",
        " \t\r\n",
        " ",
        "</s>",
        "क </s> <|endoftext|>\r\nख",
        "\U0001d11ex\U0001f600",
        "a\x00b\x0c",
    ]
    ids = [-MAX_LONG - 1, -70_000, -1, 0, 65_535, 65_536, 2**40, MAX_LONG]
    rows = [
        (i, "hin_Deva", "train", text, None, BASE_TIMESTAMP, n % 7)
        for n, (i, text) in enumerate(zip(ids, texts))
    ]
    rows += [
        (100 + 3 * n, "hin_Deva", "train", "क ख " * (n % 9), "a.example", None, n % 6)
        for n in range(1_100)
    ]
    rows += [
        (50_000, "hin_Deva", "train", "घ zz " * 9_000, "A.example", BASE_TIMESTAMP, 6)
    ]
    for index, subset in enumerate(
        ["", "../up", "HIN_DEVA", "हिंदी *", "x" * 300, None]
    ):
        rows += [
            (
                60_000 + 2 * index + offset,
                subset,
                "train",
                "same text",
                None,
                BASE_TIMESTAMP,
                2,
            )
            for offset in (0, 1)
        ]
    rows += [
        (61_000, "hin_Deva", "TRAIN", "क", None, None, 0),
        (61_001, "only_null", "train", None, None, None, 0),
    ]
    return rows + rows[:8] + rows[5:6] * 400


def _corpus_lines() -> list[tuple]:
    lines = [
        ' \t{"doc_id": 1, "text": "first", "subset": 5, "split": ["train"]} \r',
        '{"doc_id": 1, "text": "again"}',
        '{"doc_id": 2, "text": 7}',
        '{"doc_id": 2, "text": "\\u0915\\n\\"\\ud83d\\ude00", "subset": "", "split": "../हिंदी"}',
        '{"doc_id": 3, "text": "x"} tail',
        '{"doc_id": 3, "text": "x"}{"doc_id": 4, "text": "y"}',
        '{"doc_id": 3, "text": "x"}, 5',
        '{"doc_id": 3, "text": "x"}]',
        "{'doc_id': 3, 'text': 'x'}",
        '{"doc_id": 03, "text": "x"}',
        '{"doc_id": 3, "text": "raw\ttab"}',
        '[{"doc_id": 3, "text": "x"}]',
        '{"doc_id": "3", "text": "x"}',
        '{"doc_id": 3.0, "text": "x"}',
        '{"doc_id": 1000000000000000000.0, "text": "x"}',
        '{"doc_id": 3e0, "text": "x"}',
        '{"doc_id": true, "text": "x"}',
        '{"DOC_ID": 3, "meta": {"doc_id": 3}, "text": "x"}',
        f'{{"doc_id": {MAX_LONG + 1}, "text": "x"}}',
        f'{{"doc_id": {-MAX_LONG - 1}, "text": ""}}',
        "{}",
        "null",
        "\r",
        "\t ",
    ]
    return [(line_no, "odd.jsonl", line) for line_no, line in enumerate(lines)]


def _datasets() -> list[tuple]:
    def make_manifest(**overrides) -> str:
        defaults = {
            "tokenizer": "t",
            "vocab_size": 50,
            "eos_token_id": 3,
            "source": "made up",
        }
        return json.dumps(
            defaults
            | {"total_tokens": 12, "num_shards": 3, "tokens_per_shard": 4}
            | overrides,
            indent=1,
        )

    return [
        (1, "/odd/a.b (1)", make_manifest()),
        (2, "/odd/a.b (1)", make_manifest(vocab_size=2**31, eos_token_id=2**63)),
        (3, "/odd/a", make_manifest(num_shards=2**62, tokens_per_shard=2**62)),
        (4, "/odd/a/nested", make_manifest() + "x"),
        (
            5,
            "/odd/plain-file",
            make_manifest(tokenizer=7, vocab_size="50", total_tokens=12.0),
        ),
        (6, "/odd/unlisted", make_manifest(num_shards=-3, total_tokens=-12)),
        (7, "/odd/absent", None),
        (8, "/odd/empty", ""),
        (9, "/odd/हिंदी", make_manifest(num_shards=0, total_tokens=0)),
    ]


def _shard_blocks() -> list[tuple]:
    rng = random.Random(1)
    blocks_by_dataset = {
        1: [(0, 0, 5), (1, 0, 0), (2, 7, 7)],
        2: [(0, 0, 0)],
        3: [(9, 0, 1)],
        4: [(0, 0, 257), (1, 0, 256)],
        # Shard and block numbers on both sides of the bucket boundaries, plus one oversized block.
        77: [
            (5, 65_535, 900),
            (5, 65_536, 1_024),
            (5, 2**31 - 1, 0),
            (99_999, 0, 9_000),
            (100_000, 1, 3),
        ]
        + [(10**17, block_no, block_no % 4) for block_no in range(300)],
    }
    token_ids = [3, 3, 4, 5, 49, 50, 7_999, 8_000, 70_000, 2**31 - 1]
    return [
        (dataset_id, shard_no, block_no, rng.choices(token_ids, k=length))
        for dataset_id, blocks in blocks_by_dataset.items()
        for shard_no, block_no, length in blocks
    ]


def _shard_uploads() -> list[tuple]:
    rows = [
        (n, 900, f"hindi_shard_{n}.npy", BASE_TIMESTAMP, content)
        for n, (content, _) in enumerate(UPLOAD_CASES)
    ]
    later_ts = BASE_TIMESTAMP + timedelta(hours=1)
    return rows + [
        (100, 77, "hindi_shard_00005.npy", later_ts, npy_bytes([])),
        (101, 77, "hindi_shard_5.npy", BASE_TIMESTAMP, npy_bytes(range(600))),
        (102, 1, "hindi_shard_00000.npy", BASE_TIMESTAMP, npy_bytes([1])),
        (103, 1, "hindi_shard_00000.npy", BASE_TIMESTAMP, npy_bytes([2, 2])),
        (104, 1, "hindi_shard_00000.npy", later_ts, b"cut"),
        (105, 901, "hindi_shard_00001.npy\n", BASE_TIMESTAMP, npy_bytes([1])),
        (106, 901, f"hindi_shard_{'1' * 19}.npy", BASE_TIMESTAMP, npy_bytes([1])),
    ]


def _read_requests() -> list[tuple]:
    indices = [None, -MAX_LONG - 1, -1, 0, 4, 5, 11, 12, 1_923, 1_924, MAX_LONG]
    cases = [
        (kind, idx, None) for kind in ("token", "sample", "TOKEN") for idx in indices
    ]
    cases += [
        ("range", idx, length)
        for idx in indices
        for length in (None, -1, 0, 1, 12, 30, 2_500)
    ]
    requests = [
        (dataset_id, *case) for dataset_id in (1, 2, 3, 4, 77, 404) for case in cases
    ]
    rows = [(request_id, *request) for request_id, request in enumerate(requests)]
    return rows + rows[::7]


def _train_runs() -> list[tuple]:
    def make_run(
        run_id,
        dataset=77,
        shape=(7, 3, 2, 2),
        steps=40,
        key=-5,
        path="/odd/ck",
        parent=None,
        step=None,
    ):
        return (
            run_id,
            None,
            dataset,
            "t",
            50,
            3,
            *shape,
            steps,
            key,
            10,
            path,
            parent,
            step,
        )

    rows = [
        make_run(1),
        make_run(
            2,
            shape=(1, 1, 1, 1),
            steps=10**12,
            key=MAX_LONG,
            path="/odd/ck/10",
            parent=2,
            step=5,
        ),
        make_run(3, shape=(3_000, 1, 3, 5), path="/odd/c", parent=1, step=-4),
        make_run(4, dataset=1, shape=(3, 3, 1, 1), parent=3, step=None),
        make_run(5, dataset=2, parent=404, step=1),
        make_run(6, dataset=5, parent=5, step=1),
        make_run(7, dataset=3, parent=8, step=10**12),
        make_run(8, dataset=4, parent=9, step=10**12),
        make_run(9, dataset=404, parent=7, step=10**12),
        make_run(10, dataset=7, parent=7, step=1),
    ]
    return rows + [
        make_run(n, dataset=9, path=f"/odd/{n}", parent=n - 1 if n > 20 else 4, step=n)
        for n in range(20, 41)
    ]


def _run_stages() -> list[tuple]:
    return [
        *[
            (1, 3, "a", 1, 1),
            (1, 0, "A", 6, 1),
            (1, 1, "b", 6, 2),
            (1, 2, "c", 30, 1),
            (1, 4, "late", 50, 3),
        ],
        *[(2, 0, "only", 3, 9)],
        *[(3, 0, "twice", 1, 1), (3, 1, "twice", 2, 2), (3, 2, "once", 3, 2)],
        *[(8, 0, "a", 1, 1), (8, 1, "b", 3, 1), (8, 2, "c", 5, 1)],
        *[
            (5, 0, "a", 1, 1),
            (5, 1, "b", 2, 1),
            (404, 0, "a", 1, 1),
            (404, 1, "b", 2, 1),
        ],
    ]


def _stage_progress() -> list[tuple]:
    later_ts = BASE_TIMESTAMP + timedelta(minutes=1)
    records = [
        *[
            (1, "a", 2, 24, later_ts),
            (1, "a", 2, 12, BASE_TIMESTAMP),
            (1, "a", 1, 12, later_ts),
        ],
        *[
            (1, "b", 10, 48, BASE_TIMESTAMP),
            (1, "b", 10, 60, BASE_TIMESTAMP),
            (1, "c", 10, 0, BASE_TIMESTAMP),
            (1, "gone", 35, 1, BASE_TIMESTAMP),
        ],
        *[
            (2, "only", 100, 98, BASE_TIMESTAMP),
            (3, "once", -25, 0, BASE_TIMESTAMP),
            (404, "a", 1, 0, BASE_TIMESTAMP),
        ],
        *[
            (8, "a", 1, 12, BASE_TIMESTAMP),
            (8, "a", 2, None, BASE_TIMESTAMP),
            (8, "b", 3, -12, BASE_TIMESTAMP),
            (8, "c", 6, 13, BASE_TIMESTAMP),
        ],
    ]
    rows = [(record_id, *record) for record_id, record in enumerate(records)]
    return rows + rows[:4]


def _log_lines() -> list[tuple]:
    def format_step(step, loss, timestamp="2025-03-09 02:30:00", end=""):
        return (
            f"{timestamp} INFO rank=0 step={step} loss={loss} tokens_per_sec=100{end}"
        )

    first_launch_lines = [
        "loader tokens=1234 samples=5",
        "x loader tokens=11,377 samples=1,422",
        "loader tokens=1 samples=1",
        *(
            format_step(step, "9.0" if step in (2, 6, 29, 51, 55) else "2.0")
            for step in range(60)
        ),
        format_step(60, "3.0"),
        format_step(61, "nan"),
        format_step(62, "0.0"),
        format_step(63, "1.0", end="\r"),
        format_step(64, "1.0", end="\n"),
        format_step(65, "1.0", timestamp="2025-02-30 10:00:00"),
        format_step(66, "1.0", timestamp="2025-03-01 24:00:00"),
        format_step(67, "1.0", timestamp="2025-03-01 23:59:60"),
        format_step("1234567890", "1.0"),
        format_step("६८", "1.0"),
        "note step=70 loss=1.5 step=71 loss=9.5 ",
        "",
    ]
    logs = {
        (1, "training_20250309_023000.log"): first_launch_lines,
        (1, "training_20250230_000000.log"): [
            format_step(29, "2.0"),
            "loader tokens=1 samples=1\n",
        ],
        (1, "training_\U0001f600.log"): [
            format_step(55, "2.5"),
            format_step("007", "nan"),
        ],
        (1, "training_￮.log"): ["a\rb"],
        (2, "training_.log"): [
            format_step(1, "1.0"),
            format_step(2, "2.0"),
            format_step(3, "4.0"),
        ],
        (2, "Training_1.log"): [format_step(4, "99.0")],
        (404, "training_20250301_235960.log"): [format_step(1, "nan")],
    }
    rows = [
        (*log_key, 2 * index + 1, line, BASE_TIMESTAMP + timedelta(days=index * 7 % 20))
        for log_key, lines in logs.items()
        for index, line in enumerate(lines)
    ]
    return rows + rows[50:70] + rows[60:61] * 100


def _stored_files() -> list[tuple]:
    shard_suffixes = [
        "00000",
        "0",
        "2",
        "99999",
        "100000",
        "1" * 18,
        "1" * 19,
        "copy",
        "",
        "٣",
    ]
    files = [f"/odd/a.b (1)/hindi_shard_{suffix}.npy" for suffix in shard_suffixes]
    files += [
        "/odd/aXb (1)/hindi_shard_1.npy",
        "/odd/a/nested/hindi_shard_00001.npy",
        "/odd/plain-file",
        "/top",
    ]
    files += [
        "/odd/unlisted/deep/er/.hidden",
        "/odd/हिंदी/hindi_shard_7.npy",
        "/odd/a/hindi_shard_9.npy.tmp",
    ]
    files += [
        "/odd/ck/10/progress.json",
        "/odd/ck/10/20/progress.json",
        "/odd/ck/100/progress.json",
        "/odd/ck/30",
    ]
    files += [
        "/odd/ck/010/progress.json",
        "/odd/ck/.lock",
        "/odd/ck/.cache/x",
        "/odd/ck/20/model/progress.json",
    ]
    folders = [
        "/odd/empty",
        "/odd/a/hindi_shard_9.npy",
        "/odd/ck/20/progress.json",
        "/odd/ck/void",
    ]
    rows = [
        (path, False, 148 + 4 * n, BASE_TIMESTAMP + timedelta(seconds=n))
        for n, path in enumerate(files)
    ]
    return rows + [
        (path, True, 4_096, BASE_TIMESTAMP + timedelta(days=1)) for path in folders
    ]
