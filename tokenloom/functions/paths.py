"""Column expressions for paths and shard file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenloom.settings import SHARD_PREFIX

SHARD_SUFFIX = ".npy"


def base_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the path before the last slash, or an empty string for a root-level entry."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def shard_name(shard_no: Column | str, prefix: str = SHARD_PREFIX) -> Column:
    """Build a shard file name, zero-padding the shard number to at least five digits."""
    return F.concat(
        F.lit(prefix), F.format_string("%05d", shard_no), F.lit(SHARD_SUFFIX)
    )


def shard_number(file_name: Column | str, prefix: str = SHARD_PREFIX) -> Column:
    """Extract the shard number from a file name. Return null if it is not a shard file name."""
    pattern = rf"\A{re.escape(prefix)}([0-9]{{1,18}}){re.escape(SHARD_SUFFIX)}\z"
    return F.regexp_extract(file_name, pattern, 1).try_cast("bigint")


def looks_like_shard(file_name: Column, prefix: str = SHARD_PREFIX) -> Column:
    """Check whether a file name matches a loader's ``<prefix>*.npy`` glob, with or without a shard number."""
    return file_name.startswith(prefix) & file_name.endswith(SHARD_SUFFIX)


def safe_folder_name(value: Column) -> Column:
    """Sanitize a data value for use as a folder name.

    Safe values such as ``hin_Deva`` are returned unchanged. Any other value could be too long or allow path
    traversal, so it is replaced by its SHA-256 digest, prefixed so that it cannot collide with a safe value.
    """
    is_safe = value.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,99}\z")
    return F.when(is_safe, value).otherwise(
        F.concat(F.lit("sha256."), F.sha2(value, 256))
    )
