"""Build and parse the header of a shard file, a one-dimensional integer array in NPY format 1.0."""

from __future__ import annotations

import ast
import functools
from typing import NamedTuple

import numpy as np

# NPY 1.0 layout: magic string and version, two-byte header length, padded header text, then the array data.
MAGIC = b"\x93NUMPY\x01\x00"
PREAMBLE_BYTES = 10
MAX_HEADER_BYTES = PREAMBLE_BYTES + 0xFFFF
OUTPUT_DTYPE = "<u4"
OUTPUT_HEADER_BYTES = 128
OUTPUT_TOKEN_BYTES = 4
SUPPORTED_DTYPES = ("<u2", "<u4", "<i4", "<i8")


class Layout(NamedTuple):
    """Layout of the array data in an NPY file. Other fields are set only when ``status`` is ``ok``.

    ``written_ns`` is the stored file's modification time, which identifies the file version this layout describes.
    """

    status: str
    dtype: str | None = None
    n_tokens: int | None = None
    data_offset: int | None = None
    written_ns: int | None = None


def header(n_tokens: int) -> bytes:
    """Build the NPY header for an array of ``n_tokens`` values, exactly as ``numpy.save`` writes it."""
    text_length = OUTPUT_HEADER_BYTES - PREAMBLE_BYTES
    text = f"{{'descr': '{OUTPUT_DTYPE}', 'fortran_order': False, 'shape': ({n_tokens},), }}"
    return (
        MAGIC
        + text_length.to_bytes(2, "little")
        + text.ljust(text_length - 1).encode()
        + b"\n"
    )


def token_count_from_size(file_size: int) -> int:
    """Compute the token count from the file size, assuming the output header size and dtype."""
    return (file_size - OUTPUT_HEADER_BYTES) // OUTPUT_TOKEN_BYTES


def parse_header_size(file_prefix: bytes) -> int:
    """Parse the preamble and return the total header size in bytes, including the preamble."""
    return PREAMBLE_BYTES + int.from_bytes(
        file_prefix[len(MAGIC) : PREAMBLE_BYTES], "little"
    )


def read_layout(file_prefix: bytes, file_size: int) -> Layout:
    """Parse and validate a file's layout from its leading bytes and total size.

    The returned status is ``bad_header``, ``bad_layout``, ``truncated`` or ``ok``.
    """
    data_offset = parse_header_size(file_prefix)
    has_full_header = file_prefix.startswith(MAGIC) and data_offset <= len(file_prefix)
    fields = (
        _parse_header_fields(file_prefix[PREAMBLE_BYTES:data_offset])
        if has_full_header
        else None
    )
    if fields is None:
        return Layout("bad_header")
    dtype, shape = fields["descr"], fields["shape"]
    if len(shape) != 1 or dtype not in SUPPORTED_DTYPES:
        return Layout("bad_layout")
    if data_offset + shape[0] * np.dtype(dtype).itemsize > file_size:
        return Layout("truncated")
    return Layout("ok", dtype, shape[0], data_offset)


def are_token_ids(values: np.ndarray) -> bool:
    """Return whether all values are in the valid token ID range [0, 2^31)."""
    return not values.size or (int(values.min()) >= 0 and int(values.max()) < 1 << 31)


@functools.lru_cache(maxsize=256)
def _parse_header_fields(text: bytes) -> dict | None:
    try:
        fields = ast.literal_eval(text.decode("latin-1").strip())
    except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
        return None
    match fields:
        case {
            "descr": _,
            "fortran_order": bool(),
            "shape": tuple(shape),
            **others,
        } if not others:
            return (
                fields if all(type(dim) is int and dim >= 0 for dim in shape) else None
            )
    return None
