"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

Vectors are quantized to integers so that scores and ties are exact, and each is stored once with its one-bit codes
(see ``bit_codes``). Anchors and rows are partitioned into blocks of bounded size. Each task searches one row block
for one anchor block and emits only the top-k rows per anchor. Positives are searched within each label, and their
scores define the score bands used to search all rows for negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long, ceil_div, div
from tokenloom.functions.evaluation import once
from tokenloom.llm.bit_codes import N_CODES, CodedVectors, Codes, encode
from tokenloom.operators.joins import lookup_join
from tokenloom.scratch import stage
from tokenloom.session import parallelism, ship_package
from tokenloom.settings import require_positive

# Exclusive upper bound on scores, provided every vector's squared norm is also below it.
MAX_SCORE = 1 << 62

_MIN_BLOCK_ROWS = 1_024
_RESULT_COLUMNS = ("anchor_id", "band_id", "band_high", "vec_id", "score")


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining. ``block_values`` and ``seed`` affect execution only, not results.

    Attributes:
        scale: the quantization factor; a component x becomes the integer floor(scale * x).
        n_positives: the number of top-scoring rows with the anchor's label to use as positives.
        n_negatives: the maximum number of negatives per anchor-positive pair.
        min_percent: a negative must score between this percentage and 100% of the positive's score.
        block_values: the approximate maximum number of vector components in a row or anchor block.
        seed: the seed for the random rotation.
    """

    scale: int = 256
    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    block_values: int = 1 << 22
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(scale=self.scale, block_values=self.block_values)
        require_positive(n_positives=self.n_positives, n_negatives=self.n_negatives)
        if not 0 <= self.min_percent <= 100:
            raise ValueError("min_percent must lie between 0 and 100")


def mine_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a predicate on ``vec_id`` and ``label``. A score is the integer inner product with the anchor.
    Rows are ranked by descending score, with ties broken by the smaller ``vec_id``. No negatives are returned for a
    positive that scores below zero, or for an anchor that is the only row with its label.

    A row is excluded if its id, label or ``embedding`` is null, if a component is null or non-finite, or if its
    scaled norm is at least 2^31, where scores could overflow. Vectors of different lengths are not compared; zero
    and empty vectors score 0. Valid rows are deduplicated by id, keeping the smallest by label and vector. Empty
    input returns no rows, and other columns are ignored.
    """
    rows = stage(
        _quantize_embeddings(embeddings, settings).withColumn(
            "is_anchor", F.coalesce(is_anchor, F.lit(False))
        )
    )
    anchors = rows.where("is_anchor")

    full_score_range = F.array(
        _make_score_band(as_long(0), as_long(-MAX_SCORE), as_long(MAX_SCORE))
    )
    positives = _search_top_k(
        rows,
        anchors.withColumn("bands", full_score_range),
        True,
        settings.n_positives,
        settings,
    )

    min_score = F.ceil(
        F.col("score").cast("decimal(22)") * settings.min_percent / 100
    ).cast("bigint")
    bands = (
        positives.where(min_score <= F.col("score"))
        .groupBy("anchor_id")
        .agg(
            F.collect_list(
                _make_score_band(F.col("vec_id"), min_score, F.col("score"))
            ).alias("bands")
        )
    )
    anchors_with_bands = anchors.join(
        stage(bands).withColumnRenamed("anchor_id", "vec_id").hint("merge"), "vec_id"
    )
    return _search_top_k(
        rows, anchors_with_bands, False, settings.n_negatives, settings
    ).selectExpr(
        "anchor_id",
        "band_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "band_high AS positive_score",
        "score AS negative_score",
    )


def _make_score_band(band_id: Column, low: Column, high: Column) -> Column:
    return F.struct(band_id.alias("id"), low.alias("low"), high.alias("high"))


def _quantize_embeddings(embeddings: DataFrame, settings: MiningSettings) -> DataFrame:
    """Return the valid rows, deduplicated by id, with the quantized ``vector``, its ``length`` and its ``code``."""
    spark = embeddings.sparkSession
    values = F.col("embedding").cast("array<double>")
    ship_package(spark)
    # The norm check also drops nulls and NaNs: a null makes the sum null, and Spark orders NaN above any number.
    squared_norm_bound = F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, value: acc + F.pow(F.abs(value) * settings.scale + 1, 2),
    )
    valid_rows = embeddings.where(
        F.isnotnull("vec_id") & F.isnotnull("label") & (squared_norm_bound < MAX_SCORE)
    )
    vector = F.transform(
        values, lambda value: F.floor(value * settings.scale).cast("int")
    )
    deduplicated = (
        valid_rows.select(
            as_long("vec_id").alias("vec_id"),
            once(F.struct("label", vector.alias("vector"))).alias("row"),
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )

    @F.arrow_udf("struct<signs: binary, alignment: array<double>>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        codes = np.empty(len(vectors), object)
        for mask in (lengths == length for length in np.unique(lengths)):
            words, alignment = encode(_to_matrix(vectors.filter(mask)), settings.seed)
            codes[mask] = np.fromiter(
                zip(map(bytes, words), alignment, strict=True), object
            )
        return pa.array(
            codes,
            pa.struct({"signs": pa.binary(), "alignment": pa.list_(pa.float64())}),
        )

    return deduplicated.withColumns(
        {"length": F.array_size("vector"), "code": encode_vectors("vector")}
    )


def _search_top_k(
    rows: DataFrame,
    anchors: DataFrame,
    same_label: bool,
    k: int,
    settings: MiningSettings,
) -> DataFrame:
    """Return the top ``k`` rows per anchor and score band with their ``rank``, from the same or other labels."""
    space_keys = ["length", "label"] if same_label else ["length"]
    tile_keys = [*space_keys, "row_block", "anchor_block"]
    output_schema = ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
    n_tasks = parallelism(rows.sparkSession)
    # Assigning consecutive blocks to consecutive partitions balances the load better than hashing the tile key.
    partition_id = F.pmod(
        F.hash(*space_keys, "anchor_block") + F.col("row_block"), n_tasks
    ).cast("int")
    tiles = (
        _assign_tiles(rows, anchors, space_keys, settings)
        .withColumn("task", partition_id)
        .repartitionById(n_tasks, "task")
    )
    candidates = tiles.groupBy("task", *tile_keys).applyInArrow(
        lambda tile: _search_tile(tile, same_label, k, settings.seed), output_schema
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "band_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def _assign_tiles(
    rows: DataFrame,
    anchors: DataFrame,
    space_keys: Sequence[str],
    settings: MiningSettings,
) -> DataFrame:
    """Within each search space, replicate every row per anchor block and every anchor per row block."""
    n_rows = F.count("*")
    n_anchors = F.count_if("is_anchor")
    max_block_rows = div(settings.block_values, F.greatest("length", F.lit(16))) + 1
    min_row_blocks = F.least(
        ceil_div(n_rows, _MIN_BLOCK_ROWS), F.lit(parallelism(rows.sparkSession))
    )
    block_counts = rows.groupBy(*space_keys).agg(
        F.greatest(ceil_div(n_rows, max_block_rows), min_row_blocks).alias("row_block"),
        ceil_div(n_anchors, max_block_rows).alias("anchor_block"),
    )
    members = rows.unionByName(anchors.drop("code"), allowMissingColumns=True)
    members = lookup_join(
        members, block_counts.where("anchor_block > 0"), space_keys, salt_by=["vec_id"]
    )
    for block_col, is_partitioned in (
        ("row_block", F.isnull("bands")),
        ("anchor_block", F.isnotnull("bands")),
    ):
        hashed_block = F.array(F.pmod(F.xxhash64("vec_id"), block_col))
        all_blocks = F.sequence(as_long(0), F.col(block_col) - 1)
        members = members.withColumn(
            block_col,
            F.explode(F.when(is_partitioned, hashed_block).otherwise(all_blocks)),
        )
    return members.drop("is_anchor")


def _search_tile(tile: pa.Table, same_label: bool, k: int, seed: int) -> pa.Table:
    tile = tile.sort_by("vec_id").combine_chunks().to_batches()[0]
    is_candidate = tile["bands"].is_null().to_numpy(zero_copy_only=False)
    ids = tile["vec_id"].to_numpy()
    vectors = _to_matrix(tile["vector"])
    labels = tile["label"].dictionary_encode().indices.to_numpy()
    matches = [np.empty((len(_RESULT_COLUMNS), 0), np.int64)]
    if is_candidate.any():
        signs, alignment = tile["code"].filter(is_candidate).flatten()
        words = np.frombuffer(b"".join(signs.to_pylist()), np.uint64).reshape(
            len(signs), N_CODES, -1
        )
        block = CodedVectors(
            vectors[is_candidate], Codes(words, _to_matrix(alignment)), seed
        )
        candidate_ids = ids[is_candidate]
        candidate_labels = labels[is_candidate]
        for anchor in np.flatnonzero(~is_candidate):
            bands = tile["bands"][anchor].as_py()
            eligible = ((candidate_labels == labels[anchor]) == same_label) & (
                candidate_ids != ids[anchor]
            )
            results = block.search(
                vectors[anchor],
                eligible,
                [(band["low"], band["high"]) for band in bands],
                k,
            )
            for band, (top_indices, scores) in zip(bands, results, strict=True):
                matches.append(
                    np.broadcast_arrays(
                        ids[anchor],
                        band["id"],
                        band["high"],
                        candidate_ids[top_indices],
                        scores,
                    )
                )
    return pa.table(dict(zip(_RESULT_COLUMNS, np.hstack(matches), strict=True)))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))
