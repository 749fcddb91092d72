"""Streaming deduplication with no expiry and without a state row per document.

Ids are bucketed into ranges, and each range stores its seen ids as run boundaries, so deduplication is exact.
A fully seen range takes four bytes of state, as does an isolated id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tokenloom.operators.repeats import deduplicate_locally

# A range is the unit of both parallelism and state, so a delivery of consecutive ids should still span many ranges.
RANGE_BITS = 12

_BOUNDARY_DTYPE = "<u2"


def deduplicate_stream(stream_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the first row for each integer key over the lifetime of the stream. A null key fails the query."""
    range_id = F.coalesce(
        F.shiftright(key, RANGE_BITS),
        F.raise_error(f"a row of the stream has no {key}"),
    )

    def deduplicate_range(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen_mask = decode_runs(state.get[0] if state.exists else b"")
        for pdf in pdfs:
            offsets, first_indices = np.unique(
                pdf[key].to_numpy() % len(seen_mask), return_index=True
            )
            unseen_indices = first_indices[~seen_mask[offsets]]
            if len(unseen_indices):
                seen_mask[offsets] = True
                state.update((encode_runs(seen_mask),))
                yield pdf.take(unseen_indices)

    bucketed_df = deduplicate_locally(stream_df).withColumn("_range", range_id)
    timeout = GroupStateTimeout.NoTimeout
    deduped_df = bucketed_df.groupBy("_range").applyInPandasWithState(
        deduplicate_range, bucketed_df.schema, "edges binary", "append", timeout
    )
    return deduped_df.drop("_range")


def encode_runs(seen_mask: np.ndarray) -> bytes:
    """Encode a boolean mask as the start and end offsets of each run of True values."""
    return (
        np.flatnonzero(np.diff(seen_mask, prepend=False, append=False))
        .astype(_BOUNDARY_DTYPE)
        .tobytes()
    )


def decode_runs(boundaries: bytes) -> np.ndarray:
    """Decode the output of ``encode_runs`` into the boolean mask for one range."""
    is_boundary = np.zeros((1 << RANGE_BITS) + 1, bool)
    is_boundary[np.frombuffer(boundaries, _BOUNDARY_DTYPE)] = True
    return np.logical_xor.accumulate(is_boundary[:-1])
