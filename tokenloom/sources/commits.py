"""Track the commit state of jobs that write a folder of shards.

Shards are written one by one under their final names, so a restarted job can reuse them and no final move is needed.
They become a dataset only on commit, which is recorded by a manifest or, if there is none, by a small marker file.
A folder with neither is assumed to have been written by another tool and is treated as committed.
"""

from __future__ import annotations

from tokenloom.settings import MANIFEST_NAME
from tokenloom.sources import filesystem

MARKER_NAME = "_job.json"
WRITING = "writing"
COMMITTED = "committed"
ABORTED = "aborted"


def begin(folder: str) -> None:
    """Mark an empty or missing folder as being written. A folder containing only a marker counts as empty."""
    if any(entry.base_name != MARKER_NAME for entry in filesystem.children(folder)):
        raise FileExistsError(f"{folder} is not empty")
    write_job_marker(folder, WRITING)


def write_job_marker(folder: str, state: str) -> None:
    """Write the job state to the folder's marker file."""
    filesystem.write_json(f"{folder}/{MARKER_NAME}", {"state": state})


def is_uncommitted(folder: str) -> bool:
    """Return whether a job started writing to the folder but has not committed."""
    marker = filesystem.read_json(f"{folder}/{MARKER_NAME}") or {"state": COMMITTED}
    return (
        marker["state"] != COMMITTED
        and filesystem.describe(f"{folder}/{MANIFEST_NAME}") is None
    )
