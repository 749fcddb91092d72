"""Tests for shard folder contents after preparing, interrupting, resuming, overwriting and extending."""

from __future__ import annotations

import gzip
import json
import random
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from functools import partial
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    checksum,
    npy_bytes,
    make_numeric_corpus,
    make_numeric_tokenizer,
    read_rows,
    load_shard_tokens,
    split_full_chunks,
    build_token_stream,
    subword_ids,
    read_training_texts,
    collect_sorted_tuples,
)
from tokenloom.operators.budget import tokenize_to_budget
from tokenloom.plans.preparation import ShardFolder, prepare_corpus
from tokenloom.plans.subsets import prepare_subsets
from tokenloom.plans.text_corpus import TextFiles, prepare_files
from tokenloom.queries import preparation, tokens
from tokenloom.settings import ShardSettings
from tokenloom.sources.corpus import Corpus
from tokenloom.tokenizing.hashing import HashingTokenizer

DOCUMENTS = [[10, 11, 12], [], None, [20, 21, 22, 23, 24, 25], [30, 31], [40, 41, 42]]
FIRST = [10, 11, 12, 3, 3, 20, 21, 22]
SECOND = [23, 24, 25, 3, 30, 31, 3, 40]
REST = [41, 42, 3]
EIGHT_TOKEN_SETTINGS = ShardSettings(tokens_per_shard=8, budget=None)


def open_folder(
    spark,
    path,
    settings=EIGHT_TOKEN_SETTINGS,
    if_exists="resume",
    tokenizer=None,
    source="made up",
):
    return ShardFolder(
        spark,
        str(path),
        tokenizer or make_numeric_tokenizer(),
        settings,
        source,
        if_exists,
    )


def load_manifest(folder: Path) -> dict:
    return json.loads((folder / "metadata.json").read_text())


def get_file_stats(folder: Path, pattern: str = "*.npy") -> dict:
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in folder.rglob(pattern)
    }


def test_prepare_corpus_writes_numpy_compatible_shards_and_manifest(spark, tmp_path):
    corpus = make_numeric_corpus(spark, DOCUMENTS)
    corpus.union(corpus).union(
        make_numeric_corpus(spark, [[99]], 50, split="test")
    ).write.json(str(tmp_path / "corpus"))
    source = Corpus(str(tmp_path / "corpus"), format="json")
    folder = tmp_path / "with space"

    report = prepare_corpus(
        spark, source, folder.as_posix(), make_numeric_tokenizer(), EIGHT_TOKEN_SETTINGS
    )

    assert (report.num_shards, report.total_tokens, report.null_texts_skipped) == (
        2,
        16,
        1,
    )
    assert [path.read_bytes() for path in sorted(folder.glob("*.npy"))] == [
        npy_bytes(FIRST),
        npy_bytes(SECOND),
    ]
    assert load_manifest(folder) == {
        "tokenizer": "numbers",
        "vocab_size": 1_000,
        "eos_token_id": 3,
        "total_tokens": 16,
        "num_shards": 2,
        "tokens_per_shard": 8,
        "source": source.source,
    }


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({"budget": 8}, [FIRST]),
        ({"budget": 9}, [FIRST, SECOND]),
        ({"keep_partial": True}, [FIRST, SECOND, REST]),
        ({"document_batch": 2}, [FIRST]),
        ({"tokens_per_shard": 19}, [FIRST + SECOND + REST]),
        ({"tokens_per_shard": 20}, []),
        ({"tokens_per_shard": 1}, [[token] for token in FIRST + SECOND + REST]),
    ],
)
def test_settings_control_which_shards_are_written(spark, tmp_path, changes, expected):
    open_folder(spark, tmp_path, replace(EIGHT_TOKEN_SETTINGS, **changes)).prepare(
        make_numeric_corpus(spark, DOCUMENTS)
    )
    assert load_shard_tokens(tmp_path) == expected
    manifest = load_manifest(tmp_path)
    assert (manifest["num_shards"], manifest["total_tokens"]) == (
        len(expected),
        sum(map(len, expected)),
    )


def test_rejects_non_positive_budget_or_shard_size(spark, awkward_dir):
    for name in ("budget", "tokens_per_shard"):
        with pytest.raises(ValueError, match=name):
            ShardSettings(**{name: 0})
    with pytest.raises(ValueError, match="budget"):
        tokens.token_budget(spark, awkward_dir, budget=0)


def test_non_empty_folder_is_rejected_and_overwrite_archives_stale_shards(
    spark, tmp_path
):
    (tmp_path / "hindi_shard_00007.npy").write_bytes(npy_bytes([1]))
    (tmp_path / "notes.txt").write_text("not ours")
    for if_exists in ("error", "resume"):
        with pytest.raises(FileExistsError):
            open_folder(spark, tmp_path, if_exists=if_exists)

    open_folder(spark, tmp_path, if_exists="overwrite").prepare(
        make_numeric_corpus(spark, DOCUMENTS)
    )

    assert (
        load_shard_tokens(tmp_path) == [FIRST, SECOND]
        and len(list(tmp_path.rglob("*.npy"))) == 2
    )
    assert (tmp_path / "notes.txt").exists() and list(
        tmp_path.glob("_superseded/*/hindi_shard_00007.npy.old")
    )


def test_resume_writes_only_missing_shards_and_is_idempotent(spark, tmp_path):
    rng = random.Random(2)
    documents = [rng.choices(range(4, 999), k=rng.randrange(20)) for _ in range(40)]
    corpus = make_numeric_corpus(spark, documents)
    interrupted_folder = open_folder(spark, tmp_path)
    interrupted_folder.plan(corpus)
    interrupted_folder.write_shards(corpus, below=20)
    # Simulate the partial temp file left by a task that fails mid-write.
    (tmp_path / "hindi_shard_00012.npy").rename(tmp_path / ".draft-0").write_bytes(
        b"half"
    )
    stats_before = get_file_stats(tmp_path)
    assert len(stats_before) == 19 and not (tmp_path / "metadata.json").exists()

    # The first documents are entirely within completed shards, so resuming must not need them.
    open_folder(spark, tmp_path).prepare(corpus.where("doc_id > 2"))
    assert load_shard_tokens(tmp_path) == split_full_chunks(
        build_token_stream(documents), 8
    )
    assert stats_before.items() <= get_file_stats(tmp_path).items()

    final_stats = get_file_stats(tmp_path, "*")
    assert open_folder(spark, tmp_path).prepare(corpus).written.isEmpty()
    assert get_file_stats(tmp_path, "*") == final_stats


def test_resume_rejects_changed_arguments_or_documents(spark, tmp_path):
    open_folder(spark, tmp_path).plan(make_numeric_corpus(spark, DOCUMENTS))
    for overrides in (
        {"settings": replace(EIGHT_TOKEN_SETTINGS, budget=8)},
        {"tokenizer": make_numeric_tokenizer("other")},
        {"source": "x"},
    ):
        with pytest.raises(ValueError, match="other arguments"):
            open_folder(spark, tmp_path, **overrides)
    with pytest.raises(Exception, match="document 0 has changed"):
        open_folder(spark, tmp_path).prepare(
            make_numeric_corpus(spark, [[10, 11, 13], *DOCUMENTS[1:]])
        )
    assert not (tmp_path / "metadata.json").exists()


def test_extend_carries_over_remaining_tokens_and_is_idempotent(spark, tmp_path):
    deliveries = [
        DOCUMENTS,
        [[50]],
        [None],
        [[60, 61]],
        [[70]],
        [[80], list(range(100, 120))],
    ]
    for delivery_no, documents in enumerate(deliveries):
        stats_before = get_file_stats(tmp_path)
        # Later deliveries have lower doc IDs but must still be appended last.
        delivery = make_numeric_corpus(
            spark, documents, first_id=-10 * delivery_no, delivery_no=delivery_no
        )
        open_folder(spark, tmp_path).extend(delivery)
        expected = split_full_chunks(
            build_token_stream(sum(deliveries[: delivery_no + 1], [])), 8
        )
        assert load_shard_tokens(tmp_path) == expected and load_manifest(tmp_path)[
            "num_shards"
        ] == len(expected)
        assert stats_before.items() <= get_file_stats(tmp_path).items()

    final_stats = get_file_stats(tmp_path, "*")
    open_folder(spark, tmp_path).extend(delivery)
    assert get_file_stats(tmp_path, "*") == final_stats


def test_compacted_journal_still_deduplicates_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tokenloom.plans.preparation.MAX_SPENT_INSTALMENTS", 2)
    deliveries = [
        make_numeric_corpus(spark, DOCUMENTS, 10 * delivery_no, delivery_no=delivery_no)
        for delivery_no in range(5)
    ]
    for delivery in (*deliveries, deliveries[1]):
        report = open_folder(spark, tmp_path).extend(delivery)
    assert (
        load_shard_tokens(tmp_path)
        == split_full_chunks(build_token_stream(DOCUMENTS * 5), 8)
        and report.null_texts_skipped == 5
    )
    assert (
        len(json.loads((tmp_path / "_preparation.json").read_text())["instalments"])
        <= 3
    )


def test_extend_handles_partial_and_late_deliveries(spark, tmp_path):
    delivery = make_numeric_corpus(spark, DOCUMENTS, delivery_no=5)
    late_delivery = make_numeric_corpus(spark, [[50] * 4], 90)
    folder = open_folder(spark, tmp_path)
    folder.extend(delivery.where("doc_id < 4"))
    report = folder.extend(delivery.union(late_delivery))
    assert load_shard_tokens(tmp_path) == split_full_chunks(
        build_token_stream([*DOCUMENTS[:4], [50] * 4, *DOCUMENTS[4:]]), 8
    )
    assert (report.total_tokens, report.null_texts_skipped) == (24, 1)


def test_extend_stops_at_budget(spark, tmp_path):
    folder = open_folder(spark, tmp_path, replace(EIGHT_TOKEN_SETTINGS, budget=24))
    for delivery_no in range(3):
        folder.extend(
            make_numeric_corpus(
                spark, DOCUMENTS, 10 * delivery_no, delivery_no=delivery_no
            )
        )
    assert (
        load_shard_tokens(tmp_path)
        == split_full_chunks(build_token_stream(DOCUMENTS * 2), 8)[:3]
    )


def test_extend_with_larger_budget_matches_single_run(spark, tmp_path):
    rng = random.Random(3)
    documents = [
        [5, 6],
        list(range(100, 130)),
        *(rng.choices(range(4, 999), k=rng.randrange(9)) for _ in range(40)),
    ]
    corpus = make_numeric_corpus(spark, documents).withColumn(
        "delivery_no", F.expr("int(doc_id % 3)")
    )
    open_folder(spark, tmp_path, replace(EIGHT_TOKEN_SETTINGS, budget=16)).prepare(
        corpus
    )
    for budget, if_exists in ((80, "resume"), (8, "extend")):
        with pytest.raises(ValueError, match="budget"):
            open_folder(
                spark, tmp_path, replace(EIGHT_TOKEN_SETTINGS, budget=budget), if_exists
            )

    # The first new budget still ends inside the document truncated by the original budget.
    for budget in (24, 80, None):
        stats_before = get_file_stats(tmp_path)
        open_folder(
            spark, tmp_path, replace(EIGHT_TOKEN_SETTINGS, budget=budget), "extend"
        ).extend(corpus)
        expected = list(
            map(npy_bytes, split_full_chunks(build_token_stream(documents)[:budget], 8))
        )
        assert [
            path.read_bytes() for path in sorted(tmp_path.glob("*.npy"))
        ] == expected
        assert stats_before.items() <= get_file_stats(
            tmp_path
        ).items() and load_manifest(tmp_path)["num_shards"] == len(expected)


@pytest.mark.parametrize("assumed_tokens", [0.01, 1, 1_024])
def test_null_text_count_stops_at_budget_regardless_of_batch_size(
    spark, tmp_path, monkeypatch, assumed_tokens
):
    monkeypatch.setattr(
        "tokenloom.operators.budget.ASSUMED_DOCUMENT_TOKENS", assumed_tokens
    )
    corpus = make_numeric_corpus(spark, [None, [7] * 9] * 100).select("doc_id", "text")
    assert (
        open_folder(spark, tmp_path, replace(EIGHT_TOKEN_SETTINGS, budget=16))
        .prepare(corpus)
        .null_texts_skipped
        == 2
    )


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_text_only_files_are_processed_in_path_and_row_order(
    spark, tmp_path, file_format
):
    def write_documents(name, documents):
        path = tmp_path / "corpus" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        texts = [None if ids is None else " ".join(map(str, ids)) for ids in documents]
        if file_format == "parquet":
            pq.write_table(pa.table({"text": texts}), path, row_group_size=2)
        else:
            lines = "".join(json.dumps({"text": text}) + "\n" for text in texts)
            path.with_suffix(".gz").write_bytes(gzip.compress(lines.encode()))

    write_documents("hi/train/z", DOCUMENTS[5:])
    write_documents("hi/train/a", DOCUMENTS[:3])
    write_documents("hi/train/b/nested", DOCUMENTS[3:5])
    write_documents("hi/test/a", [["unreadable"]])
    files = TextFiles(f"{tmp_path}/corpus", "hi", "train", file_format)
    prepare = partial(
        prepare_files,
        spark,
        files,
        f"{tmp_path}/out",
        make_numeric_tokenizer(),
        load_bytes=1,
    )

    assert prepare(
        replace(EIGHT_TOKEN_SETTINGS, budget=8)
    ).null_texts_skipped == 1 and load_shard_tokens(tmp_path / "out") == [FIRST]
    assert (
        prepare(replace(EIGHT_TOKEN_SETTINGS, budget=99), "extend").total_tokens == 16
    )
    assert load_shard_tokens(tmp_path / "out") == [FIRST, SECOND]


def test_files_are_processed_in_batches_without_budget(spark, tmp_path):
    (tmp_path / "corpus").mkdir()
    for file_no in range(3):
        (tmp_path / f"corpus/{file_no}.json").write_text(
            json.dumps({"text": f"1{file_no} 2{file_no}"})
        )
    files = TextFiles(f"{tmp_path}/corpus", None, None, "json")
    settings = ShardSettings(4, budget=None)
    report = prepare_files(
        spark,
        files,
        f"{tmp_path}/out",
        make_numeric_tokenizer(),
        settings,
        load_files=2,
    )
    assert (
        load_shard_tokens(tmp_path / "out") == [[10, 20, 3, 11], [21, 3, 12, 22]]
        and report.total_tokens == 8
    )


def test_prepare_text_files_matches_sequential_reference(spark, as_if_large, data_root):
    stream, sources, line_counts = [], [], Counter()
    for row in sorted(
        read_rows(data_root / "sf0.01", "corpus_lines"),
        key=itemgetter("file_name", "line_id"),
    ):
        line_counts[row["file_name"]] += 1
        with suppress(ValueError, TypeError, KeyError):
            if isinstance(text := json.loads(row["line"])["text"], str):
                stream += [*subword_ids(text), 2]
                sources += [(row["file_name"], line_counts[row["file_name"]])] * (
                    len(stream) - len(sources)
                )
    shards = [stream[start : start + 10_000] for start in range(0, len(stream), 10_000)]
    expected = [
        (n, len(ids) == 10_000, *sources[n * 10_000], len(ids), checksum(ids))
        for n, ids in enumerate(shards)
    ]
    assert (
        collect_sorted_tuples(
            preparation.prepare_text_files(spark, str(data_root / "sf0.01"))
        )
        == expected
    )


def test_combined_deliveries_fill_budget_in_delivery_order(spark, tmp_path):
    early_docs = [[token] for token in range(10, 40)]
    late_docs = [[99]] * 30
    combined_df = make_numeric_corpus(spark, early_docs, 100, delivery_no=1).union(
        make_numeric_corpus(spark, late_docs, delivery_no=2)
    )
    open_folder(spark, tmp_path, replace(EIGHT_TOKEN_SETTINGS, budget=16)).extend(
        combined_df
    )
    assert (
        load_shard_tokens(tmp_path)
        == split_full_chunks(build_token_stream(early_docs), 8)[:2]
    )


def test_tokenization_stops_soon_after_each_subset_reaches_budget(spark):
    corpus = spark.range(60_000).selectExpr(
        "id * id AS doc_id",
        "if(id % 10 = 0, 'rare', 'common') AS subset",
        "repeat('a ', 9) AS text",
    )
    tokenized_df = tokenize_to_budget(corpus, HashingTokenizer().count_tokens, 20_000)
    for subset, n_docs, max_doc_id in (
        tokenized_df.groupBy("subset").agg(F.count("*"), F.max("doc_id")).collect()
    ):
        assert 2_000 <= n_docs <= 3_000
        assert (
            n_docs
            == corpus.where(
                (F.col("subset") == subset) & (F.col("doc_id") <= max_doc_id)
            ).count()
        )


def test_each_subset_is_written_to_its_own_output_subfolder(spark, tmp_path):
    corpus = make_numeric_corpus(spark, DOCUMENTS).union(
        make_numeric_corpus(spark, [[7] * 40], 10, subset="../up")
    )
    corpus.union(make_numeric_corpus(spark, [[5]], 20, subset="tiny")).write.parquet(
        str(tmp_path / "corpus")
    )
    args = (
        Corpus(str(tmp_path / "corpus"), subset=None),
        str(tmp_path / "out"),
        make_numeric_tokenizer(),
    )

    manifests = prepare_subsets(
        spark, *args, replace(EIGHT_TOKEN_SETTINGS, budget=24)
    ).collect()

    assert {Path(row.folder).parent for row in manifests} == {tmp_path / "out"}
    assert {
        row.subset: (row.status, row.num_shards, load_shard_tokens(row.folder))
        for row in manifests
    } == {
        "hin_Deva": ("ok", 2, [FIRST, SECOND]),
        "../up": ("ok", 3, [[7] * 8] * 3),
        "tiny": ("ok", 0, []),
    }
    with pytest.raises(Exception, match="is not empty"):
        prepare_subsets(spark, *args, EIGHT_TOKEN_SETTINGS)


def test_subword_shards_match_sequential_reference(spark, awkward_dir):
    stream = build_token_stream(
        map(subword_ids, read_training_texts(awkward_dir)["hin_Deva"].values()), eos=2
    )
    expected = [
        (shard_no, f"hindi_shard_{shard_no:05d}.npy", 10_000, sum(ids), checksum(ids))
        for shard_no, ids in enumerate(split_full_chunks(stream, 10_000))
    ]
    assert (
        collect_sorted_tuples(preparation.prepare_shards(spark, awkward_dir))
        == expected
    )


def test_subset_manifests_match_corpus_totals(spark, awkward_dir):
    manifests = preparation.prepare_all_subsets(spark, awkward_dir)
    expected = [
        (subset, "vocab", 64_016, 3, total_tokens, n_shards, 10_000)
        for subset, _, total_tokens, n_shards, _ in collect_sorted_tuples(
            preparation.corpus_totals(spark, awkward_dir)
        )
    ]
    assert collect_sorted_tuples(manifests.drop("source")) == expected
    assert all(row.subset in row.source for row in manifests.collect())
