"""Prepare every language subset of a corpus in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long
from tokenloom.functions.paths import safe_folder_name, shard_name
from tokenloom.operators.budget import CountingTokenize, tokenize_to_budget
from tokenloom.operators.documents import (
    document_spans,
    keep_full_doc_batches,
    offsets_in_one_scan,
)
from tokenloom.operators.shards import cut_shards, keep_full_shards, stored_totals
from tokenloom.plans.folders import claim_folders
from tokenloom.scratch import checkpoint
from tokenloom.settings import ShardSettings
from tokenloom.sources.corpus import Corpus
from tokenloom.sources.filesystem import qualify_path
from tokenloom.sources.manifests import (
    fetch_manifests,
    parse_manifests,
    write_manifests,
)
from tokenloom.sources.shard_writer import write_shard_files
from tokenloom.tokenizing.base import Tokenizer


def prepare_subsets(
    spark: SparkSession,
    corpus: Corpus,
    output: str,
    tokenizer: Tokenizer,
    settings: ShardSettings = ShardSettings(),
    overwrite: bool = False,
) -> DataFrame:
    """Write each subset's shards and then its manifest to ``<output>/<subset>``; the budget is per subset.

    All subsets share the same Spark stages, so the job count does not grow with the number of small subsets.

    Returns:
        ``subset``, ``folder`` and the manifest read back from that folder.
    """
    documents = corpus.read(spark).select("doc_id", "subset", "text")
    if settings.document_batch:
        documents = keep_full_doc_batches(documents, settings.document_batch)
    tokenize = CountingTokenize(tokenizer.tokenize)
    # Filter out null texts by n_tokens. Filtering on ids would force length-only scans to decode all tokens.
    tokenized = tokenize_to_budget(documents, tokenize, settings.token_limit).where(
        F.isnotnull("n_tokens")
    )
    offsets = checkpoint(
        offsets_in_one_scan(tokenized, tokenize.n_documents).drop(
            "ordinal", "stream_docs"
        )
    )

    folder = F.concat(
        F.lit(f"{qualify_path(spark, output)}/"), safe_folder_name(F.col("subset"))
    )
    totals = stored_totals(offsets, ["subset"], settings).withColumn("folder", folder)
    totals = claim_folders(totals, settings.prefix, overwrite)

    shard_spans = keep_full_shards(
        cut_shards(document_spans(tokenized, offsets), settings.tokens_per_shard),
        settings,
    )
    path = F.concat_ws("/", folder, shard_name("shard_no", settings.prefix))
    write_shard_files(
        shard_spans, ["subset", "shard_no"], path, length=F.col("shard_tokens")
    )

    manifest_fields = {name: F.lit(value) for name, value in tokenizer.facts().items()}
    manifest_fields["tokens_per_shard"] = as_long(settings.tokens_per_shard)
    manifest_fields["source"] = F.format_string(
        "%s (%s, %s)", F.lit(corpus.path), "subset", F.lit(corpus.split)
    )
    manifests = write_manifests(totals.withColumns(manifest_fields))
    return parse_manifests(fetch_manifests(manifests.select("subset", "folder")))
