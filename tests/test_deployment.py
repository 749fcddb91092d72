"""Test the package as deployed to a cluster: a zip archive that is neither installed nor in the working directory."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
from pathlib import Path

import tokenloom

DRIVER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from tokenloom.cli import main
from tokenloom.session import build_session
main(sys.argv[2:], build_session("local[2]", {"spark.sql.shuffle.partitions": "2"}))
"""


def test_follow_command_runs_from_zip_archive(tmp_path):
    package_dir = Path(tokenloom.__file__).parent
    archive = shutil.make_archive(
        f"{tmp_path}/code", "zip", package_dir.parent, package_dir.name
    )
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/training_1.log").write_text("one\ntwo\n")
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        archive,
        "follow",
        "logs",
        "followed",
    ]
    output = subprocess.check_output(
        command, cwd=tmp_path, env=env, text=True, timeout=300
    )
    assert "training_1.log: 2 lines\none\ntwo\n" in output
