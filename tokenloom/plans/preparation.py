"""Tokenize a corpus into a folder of shards, with support for resuming and incremental appends."""

from __future__ import annotations

import logging
import math
import uuid
from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long
from tokenloom.functions.paths import shard_name
from tokenloom.functions.token_arrays import token_array_length, wrap_to_int64
from tokenloom.operators.blocks import BLOCK_TOKENS
from tokenloom.operators.budget import (
    CountingTokenize,
    CorpusKeyStats,
    tokenize_to_budget,
)
from tokenloom.operators.corpus import select_documents_by_id
from tokenloom.operators.documents import document_offsets, keep_full_doc_batches
from tokenloom.operators.joins import broadcast_if_small
from tokenloom.operators.shard_files import numbered_shards
from tokenloom.operators.shards import cut_shards
from tokenloom.operators.spans import clip_spans, slice_ids
from tokenloom.plans.folders import JOURNAL_NAME, claim_folder
from tokenloom.scratch import checkpoint
from tokenloom.settings import MANIFEST_NAME, ShardSettings
from tokenloom.sources import filesystem
from tokenloom.sources.corpus import Corpus
from tokenloom.sources.listing import create_folder_table, list_folders
from tokenloom.sources.manifests import write_manifest
from tokenloom.sources.shard_reader import (
    read_blocks,
    read_layouts,
    compute_file_checksums,
)
from tokenloom.sources.shard_writer import WRITE_RESULT_FIELDS, write_shard_files
from tokenloom.sources.tables import create_literal_df, write_table
from tokenloom.tokenizing.base import Tokenizer

logger = logging.getLogger(__name__)

IfExists = Literal["error", "resume", "extend", "overwrite"]

WORK_FOLDER = "_preparation"
MAX_SPENT_INSTALMENTS = 32
INDEX_SCHEMA = (
    "doc_id bigint, delivery_no int, start bigint, n_tokens bigint, ids_hash bigint"
)


@dataclass
class Increment:
    """A batch of documents appended to the stream, covering token offsets ``[begin, end)``.

    Attributes:
        stored: total number of stream tokens stored in shards once this increment is finished.
        cut_deliveries: the last delivery among its input documents, if the budget truncated it in ``doc_id`` order.
    """

    name: str
    begin: int
    end: int
    stored: int
    last_delivery: int
    null_texts: int
    cut_deliveries: int | None = None
    finished: bool = False

    @property
    def leftover_start(self) -> int:
        """Stream offset of the first token in this increment's leftover file."""
        return max(self.begin, self.stored)


@dataclass(frozen=True)
class PreparationReport:
    """The state of a folder after a job. ``written`` has one write result per shard written by that job."""

    num_shards: int
    total_tokens: int
    null_texts_skipped: int
    written: DataFrame


class ShardFolder:
    """A folder of shards storing a single token stream, which is appended to in increments (instalments).

    Each increment is planned first: its documents are tokenized, their offsets are saved to an index, and it
    is recorded in a journal. Its shards are written next, and any tokens after the last full shard go to a
    leftover file for the next increment. Finally, the journal and manifest are updated. A job interrupted at
    any point can resume from the folder's state alone; only documents in missing shards are retokenized.

    Concurrent writers are not supported. Documents have ``doc_id``, ``text`` and, optionally, ``delivery_no``.

    Args:
        source: corpus name to record in the manifest.
        if_exists: how to handle a non-empty folder. ``resume`` continues it, provided that it was
            created with the same tokenizer, settings and source. ``extend`` also accepts a larger budget.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tokenizer: Tokenizer,
        settings: ShardSettings,
        source: str,
        if_exists: IfExists = "error",
    ):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.tokenizer = tokenizer
        self.settings = settings
        self._arguments = tokenizer.facts() | asdict(settings)
        self._arguments |= {
            "tokenizer_fingerprint": tokenizer.fingerprint,
            "source": source,
        }
        self._instalments: list[Increment] = []
        self._tokenized: DataFrame | None = None

        should_resume = if_exists in ("resume", "extend")
        journal = (
            filesystem.read_json(f"{self.path}/{JOURNAL_NAME}")
            if should_resume
            else None
        )
        if journal is None:
            claim_folder(
                spark, self.path, settings.prefix, overwrite=if_exists == "overwrite"
            )
            self._save_journal()
            return
        saved_args = journal["arguments"]
        if if_exists == "extend" and (settings.budget or math.inf) > (
            saved_args["budget"] or math.inf
        ):
            saved_args["budget"] = settings.budget
        if changed_args := [
            name for name, value in self._arguments.items() if saved_args[name] != value
        ]:
            raise ValueError(
                f"{self.path} was begun with other arguments: {', '.join(changed_args)}"
            )
        self._instalments = [Increment(**entry) for entry in journal["instalments"]]

    @property
    def stream_tokens(self) -> int:
        """Length of the stream planned so far, including tokens not stored in shards."""
        return self._instalments[-1].end if self._instalments else 0

    @property
    def stored_tokens(self) -> int:
        """Number of tokens in shards once all planned increments are written."""
        return self._instalments[-1].stored if self._instalments else 0

    @property
    def num_shards(self) -> int:
        """Number of shards once all planned increments are written."""
        return -(-self.stored_tokens // self.settings.tokens_per_shard)

    @property
    def is_full(self) -> bool:
        """Whether the manifest's token count has reached the limit set by the budget."""
        manifest = filesystem.read_json(f"{self.path}/{MANIFEST_NAME}") or {}
        return manifest.get("total_tokens", 0) == self.settings.token_limit

    @property
    def last_delivery(self) -> int | None:
        """Highest delivery number among the planned documents."""
        return max(
            (increment.last_delivery for increment in self._instalments), default=None
        )

    def prepare(
        self, documents: DataFrame, outline: CorpusKeyStats | None = None
    ) -> PreparationReport:
        """Write the documents to shards in ``doc_id`` order, or resume an interrupted preparation.

        If ``outline`` is given, its key statistics are used to skip files beyond the budget.
        """
        if not self._instalments:
            self.plan(
                documents, outline=None if self.settings.document_batch else outline
            )
        return self._complete(documents)

    def extend(self, documents: DataFrame) -> PreparationReport:
        """Append documents that are not yet in the stream, in ``(delivery_no, doc_id)`` order.

        Existing shards are never modified: late-arriving documents are appended and replayed ones are ignored.
        If the budget was raised, the stream resumes at the previous cutoff, mid-document and in the original
        order, so the result matches a single preparation with the new budget.
        """
        if self.settings.keep_partial:
            raise ValueError(
                "a folder that keeps an incomplete last shard cannot be extended"
            )
        if self._unfinished:
            self._complete(documents)
        self.plan(documents, by_delivery=True)
        return self._complete(documents)

    def plan(
        self,
        documents: DataFrame,
        by_delivery: bool = False,
        outline: CorpusKeyStats | None = None,
    ) -> None:
        """Start an increment: tokenize new documents up to the remaining budget and assign their offsets."""
        if self._unfinished:
            raise ValueError(f"{self.path} has an unfinished instalment")
        begin = self.stream_tokens
        limit = self.settings.token_limit
        if self.stored_tokens == limit:
            logger.warning(
                "%s has reached its budget and takes no more documents", self.path
            )
            return
        rows, n_rows = self._new_rows(documents)
        sort_keys = ["delivery_no", "doc_id"] if by_delivery else ["doc_id"]
        tokenize = CountingTokenize(self._tokenize)
        tokenized = tokenize_to_budget(
            rows, tokenize, limit and max(limit - begin, 1), sort_keys, outline, n_rows
        )
        leftover_fills_shard = self.settings.stored_tokens(begin) > self.stored_tokens
        if not (tokenize.n_documents or leftover_fills_shard):
            return
        offsets = document_offsets(
            tokenized.drop("ids").fillna(0, ["n_tokens"]),
            by_delivery,
            tokenize.n_documents,
        )
        start = (F.col("start") + begin).alias("start")
        index = offsets.select(
            "doc_id",
            F.col("delivered_in").alias("delivery_no"),
            start,
            "n_tokens",
            "ids_hash",
        )

        # Tokenization overshoots the budget by an arbitrary amount, so don't index documents past the cutoff.
        name = uuid.uuid4().hex
        within_budget = index if limit is None else index.where(F.col("start") < limit)
        n_tokens, null_texts, last_delivery = self._write_index(within_budget, name)
        n_stored = self.settings.stored_tokens(begin + n_tokens)
        last_delivery = self.last_delivery if last_delivery is None else last_delivery
        increment = Increment(
            name, begin, begin + n_tokens, n_stored, last_delivery, null_texts
        )
        if n_stored == limit and not by_delivery:
            use_stats = outline and _has_delivery(documents, outline.last_delivery)
            increment.cut_deliveries = (
                outline.last_delivery
                if use_stats
                else rows.agg(F.max("delivery_no")).first()[0]
            )
        self._instalments.append(increment)
        self._save_journal()
        self._tokenized = tokenized

    def write_shards(self, documents: DataFrame, below: int | None = None) -> DataFrame:
        """Write the planned increment's missing files and return the write results for its shards.

        Args:
            documents: needed if the increment was planned by an earlier job.
            below: exclusive upper bound on the shard numbers to write, to split the work across jobs.
        """
        if (increment := self._unfinished) is None:
            return self.report().written
        index = self._read_index([increment])
        existing_shards = None
        if (tokenized := self._tokenized) is None:
            existing_shards = broadcast_if_small(
                checkpoint(self._shard_files().select("shard_no"))
            )
            tokenized = self._tokenize_again(
                documents, self._pieces_to_write(index, existing_shards, below)
            )
        self._tokenized = None

        with_offsets = tokenized.select("doc_id", "ids").join(
            broadcast_if_small(index), "doc_id"
        )
        spans = self._with_leftovers(
            with_offsets.select("start", "n_tokens", "ids"), increment
        )
        is_shard = F.col("shard_no") < self.num_shards
        shard_path = F.concat(
            F.lit(f"{self.path}/"), shard_name("shard_no", self.settings.prefix)
        )
        leftover_tokens = increment.end - increment.leftover_start
        write_results = write_shard_files(
            self._pieces_to_write(spans, existing_shards, below),
            ["shard_no"],
            path=F.when(is_shard, shard_path).otherwise(self._leftover_path(increment)),
            length=F.when(is_shard, F.col("shard_tokens")).otherwise(leftover_tokens),
        )
        return write_results.where(is_shard)

    def report(self, write_results: DataFrame | None = None) -> PreparationReport:
        """Return the state of the folder with the given write results, which default to empty."""
        if write_results is None:
            write_results = create_literal_df(
                self.spark, [], f"shard_no bigint, {WRITE_RESULT_FIELDS}"
            )
        null_texts = sum(increment.null_texts for increment in self._instalments)
        return PreparationReport(
            self.num_shards, self.stored_tokens, null_texts, write_results
        )

    def document_index(self) -> DataFrame:
        """Return each document's span in the stream, which the shards do not record. Null texts have zero tokens."""
        return self._read_index(self._instalments).drop("ids_hash")

    def describe_shards(self) -> DataFrame:
        """Read the shard files and return ``shard_no``, ``path``, ``n_tokens``, ``id_sum`` and ``checksum``."""
        return compute_file_checksums(self._shard_files().select("shard_no", "path"))

    def describe_leftover(self) -> DataFrame:
        """Return ``shard_no``, ``n_tokens`` and ``checksum`` for the pending partial shard, if any."""
        files = self._leftover_files(self.stored_tokens, self.stream_tokens)
        if self.stored_tokens == self.settings.token_limit:
            files = files.limit(0)
        tokens = self._leftover_spans(files).select(
            "start", F.posexplode("ids").alias("place", "token")
        )
        position = F.col("start") + F.col("place") - self.stored_tokens + 1
        checksum = wrap_to_int64(F.sum((position * F.col("token")).cast("decimal(28)")))
        partial_shard = tokens.where(position > 0).groupBy(
            as_long(self.num_shards).alias("shard_no")
        )
        return partial_shard.agg(
            F.count("*").alias("n_tokens"), checksum.alias("checksum")
        )

    @property
    def _unfinished(self) -> Increment | None:
        return next(
            (increment for increment in self._instalments if not increment.finished),
            None,
        )

    def _complete(self, documents: DataFrame) -> PreparationReport:
        write_results = self.write_shards(documents)
        if increment := self._unfinished:
            increment.finished = True
            self._merge_spent_instalments()
            self._save_journal()
        total_tokens = self.stored_tokens
        totals = {"num_shards": self.num_shards, "total_tokens": total_tokens}
        manifest = filesystem.read_json(f"{self.path}/{MANIFEST_NAME}") or {}
        if not totals.items() <= manifest.items():
            write_manifest(self.path, self._arguments | totals)
        report = self.report(write_results)
        message = "%s holds %d shards with %d tokens; %d null texts skipped"
        logger.info(
            message, self.path, self.num_shards, total_tokens, report.null_texts_skipped
        )
        return report

    def _merge_spent_instalments(self) -> None:
        """Compact increments that are fully stored in shards, so the journal stays small across micro-batches.

        An older increment is merged only once the newer ones reach its size, so large indexes are rarely rewritten.
        """
        n_sharded = sum(
            increment.end <= self.stored_tokens for increment in self._instalments
        )
        if n_sharded <= MAX_SPENT_INSTALMENTS:
            return
        end = self._instalments[n_sharded - 1].end
        candidates = (
            i
            for i, inc in enumerate(self._instalments[: n_sharded - 2])
            if inc.end - inc.begin <= end - inc.end
        )
        merge_range = slice(next(candidates, n_sharded - 2), n_sharded)
        to_merge = self._instalments[merge_range]
        merged = replace(
            to_merge[0], name=uuid.uuid4().hex, end=end, stored=to_merge[-1].stored
        )
        merged.last_delivery = max(increment.last_delivery for increment in to_merge)
        merged.null_texts = sum(increment.null_texts for increment in to_merge)
        write_table(self._read_index(to_merge), self._index_path(merged.name))
        self._instalments[merge_range] = [merged]

    def _new_rows(self, documents: DataFrame) -> tuple[DataFrame, int | None]:
        """Return the documents to append and, if known, their row count for ``tokenize_to_budget``.

        ``delivered_in`` is the original delivery number, and ``delivery_no`` is the one used as the sort key.
        """
        delivery_expr = (
            "ifnull(delivery_no, 0)" if "delivery_no" in documents.columns else "0"
        )
        # The folder has a single stream, regardless of which subsets the documents come from.
        rows = documents.selectExpr(
            "doc_id", "'all' AS subset", f"{delivery_expr} AS delivered_in", "text"
        )
        if self.settings.document_batch:
            rows = keep_full_doc_batches(rows, self.settings.document_batch)
        sort_key, n_rows = F.col("delivered_in"), None
        if self._instalments:
            rows, n_rows = self._not_yet_added(rows)
            if (cutoff_delivery := self._instalments[0].cut_deliveries) is not None:
                sort_key = F.greatest(sort_key, F.lit(cutoff_delivery))
        return rows.withColumn("delivery_no", sort_key), n_rows

    def _not_yet_added(self, rows: DataFrame) -> tuple[DataFrame, int | None]:
        """Return all rows from newer deliveries, plus rows from earlier ones that are missing from the index.

        The same pass also yields the row count, which is returned as ``None`` if any ``doc_id`` is null.
        """
        is_later = F.col("delivered_in") > self.last_delivery
        n_new, n_earlier, n_null_ids = rows.agg(
            *map(F.count_if, (is_later, ~is_later, F.isnull("doc_id")))
        ).first()
        if n_earlier:
            rows, earlier = rows.where(is_later), rows.where(~is_later)
            late_ids = checkpoint(
                earlier.select("doc_id")
                .distinct()
                .join(self.document_index(), "doc_id", "left_anti")
            )
            if n_late := late_ids.count():
                rows = rows.unionByName(select_documents_by_id(earlier, late_ids))
                n_new = n_new + n_late
        return rows, None if n_null_ids else n_new

    def _tokenize(self, documents: DataFrame) -> DataFrame:
        return self.tokenizer.tokenize(documents).withColumn(
            "ids_hash", F.xxhash64("ids")
        )

    def _tokenize_again(
        self, documents: DataFrame, shard_spans: DataFrame
    ) -> DataFrame:
        """Retokenize the documents referenced by ``shard_spans``, failing if any has changed since planning."""
        expected = checkpoint(
            shard_spans.select(
                "doc_id", F.col("ids_hash").alias("planned_hash")
            ).distinct()
        )
        min_id, max_id = expected.agg(F.min("doc_id"), F.max("doc_id")).first()
        in_range = documents.where(F.col("doc_id").between(min_id, max_id)).select(
            "doc_id", "text"
        )
        joined = expected.join(
            self._tokenize(select_documents_by_id(in_range, expected)).hint("merge"),
            "doc_id",
            "left",
        )
        hash_error = F.raise_error(
            F.format_string(
                "document %d has changed since the preparation began", "doc_id"
            )
        )
        return joined.withColumn(
            "ids",
            F.when(F.expr("ids_hash = planned_hash"), F.col("ids")).otherwise(
                hash_error
            ),
        )

    def _pieces_to_write(
        self, spans: DataFrame, existing_shards: DataFrame | None, below: int | None
    ) -> DataFrame:
        """Return the spans to write, split at shard boundaries. Tokens past the last shard get the next number."""
        with_stream_length = spans.withColumn(
            "stream_tokens", as_long(self.stream_tokens)
        )
        shard_spans = cut_shards(with_stream_length, self.settings.tokens_per_shard)
        shard_spans = shard_spans.withColumn(
            "shard_no", F.least("shard_no", as_long(self.num_shards))
        )
        if below is not None:
            shard_spans = shard_spans.where(F.col("shard_no") < below)
        return (
            shard_spans
            if existing_shards is None
            else shard_spans.join(existing_shards, "shard_no", "left_anti")
        )

    def _with_leftovers(self, spans: DataFrame, increment: Increment) -> DataFrame:
        """Add leftover tokens from earlier increments that belong to the shards this increment completes."""
        start = self._instalments[-2].stored if len(self._instalments) > 1 else 0
        end = min(increment.stored, increment.begin)
        if start == end:
            return spans
        leftovers = clip_spans(
            self._leftover_spans(self._leftover_files(start, end)),
            as_long(start),
            as_long(end),
        )
        return spans.union(
            slice_ids(leftovers.where("n_tokens > 0")).select(*spans.columns)
        )

    def _leftover_files(self, first: int, end: int) -> DataFrame:
        """Return the leftover files that overlap token offsets ``[first, end)``."""
        files = [
            {
                "path": self._leftover_path(increment),
                "file_start": increment.leftover_start,
            }
            for increment in self._instalments
            if max(increment.leftover_start, first) < min(increment.end, end)
        ]
        return create_literal_df(self.spark, files, "path string, file_start bigint")

    @staticmethod
    def _leftover_spans(files: DataFrame) -> DataFrame:
        start = F.col("file_start") + as_long("block_no") * BLOCK_TOKENS
        blocks = read_blocks(read_layouts(files), ["file_start"])
        return blocks.select(
            start.alias("start"), token_array_length("ids").alias("n_tokens"), "ids"
        )

    def _leftover_path(self, increment: Increment) -> str:
        return f"{self.path}/{WORK_FOLDER}/leftover-{increment.name}.tokens"

    def _index_path(self, name: str) -> str:
        return f"{self.path}/{WORK_FOLDER}/index-{name}"

    def _write_index(self, index: DataFrame, name: str) -> tuple[int, int, int | None]:
        """Write an increment's index and return the observed token count, null text count and last delivery."""
        observation = Observation()
        observed = index.observe(
            observation,
            F.zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
            F.count_if(F.col("n_tokens") == 0).alias("null_texts"),
            F.max("delivery_no").alias("last_delivery"),
        )
        write_table(observed, self._index_path(name))
        metrics = observation.get
        return metrics["n_tokens"], metrics["null_texts"], metrics["last_delivery"]

    def _read_index(self, instalments: list[Increment]) -> DataFrame:
        paths = (self._index_path(increment.name) for increment in instalments)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(*paths)

    def _shard_files(self) -> DataFrame:
        return numbered_shards(
            list_folders(create_folder_table(self.spark, [self.path])),
            self.settings.prefix,
        )

    def _save_journal(self) -> None:
        journal = {
            "arguments": self._arguments,
            "instalments": list(map(asdict, self._instalments)),
        }
        filesystem.write_json(f"{self.path}/{JOURNAL_NAME}", journal)


def prepare_corpus(
    spark: SparkSession,
    corpus: Corpus,
    folder: str,
    tokenizer: Tokenizer,
    settings: ShardSettings = ShardSettings(),
    if_exists: IfExists = "error",
) -> PreparationReport:
    """Tokenize a corpus up to the budget, and write its shards and then their manifest to ``folder``."""
    target = ShardFolder(spark, folder, tokenizer, settings, corpus.source, if_exists)
    return target.prepare(
        corpus.read(spark), corpus.outline(spark) if settings.budget else None
    )


def extend_corpus(
    spark: SparkSession,
    corpus: Corpus,
    folder: str,
    tokenizer: Tokenizer,
    settings: ShardSettings = ShardSettings(),
) -> PreparationReport:
    """Append the corpus's new deliveries, plus any documents that now fit within a raised budget."""
    return ShardFolder(
        spark, folder, tokenizer, settings, corpus.source, "extend"
    ).extend(corpus.read(spark))


def _has_delivery(documents: DataFrame, delivery_no: int) -> bool:
    """Check that a row matches the key stats' delivery bound. Skips other deliveries and stops at the first match."""
    return (
        delivery_no == 0
        or not documents.where(F.col("delivery_no") == delivery_no).isEmpty()
    )
