"""Column expressions for parsing the trainer's log file names and log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the launcher's file names and the trainer's console lines.
LOG_PREFIX, LOG_SUFFIX = "training_", ".log"
LOG_NAME_PATTERN = r"\Atraining_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.log\z"
STEP_LINE_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d INFO rank=0 step=\d{1,9} loss=(\d+\.\d+|nan) tokens_per_sec=\d{1,9}\z"
LOSS_PATTERN = r" step=\d{1,9} loss=\d+\.\d+ "
STEP_PATTERN = r" step=(\d{1,9}) loss="
ERROR_PATTERN = r"(?s) ERROR rank=\d+ (.*)"
LOADER_PATTERN = r"loader tokens=\d{1,3}(,\d{3}){0,5} samples=\d{1,3}(,\d{3}){0,5}\z"


def is_log(file_name: Column) -> Column:
    """Check whether a file name has the training log prefix and suffix."""
    return file_name.startswith(LOG_PREFIX) & file_name.endswith(LOG_SUFFIX)


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as a timestamp without a time zone. Return null for an invalid date or time."""
    return F.when(~text.startswith("0000"), text.try_cast("timestamp_ntz"))


def parse_launch_time(file_name: Column) -> Column:
    """Parse the launch timestamp from a log file name. Return null if it has none."""
    timestamp_str = F.regexp_replace(file_name, LOG_NAME_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(file_name.rlike(LOG_NAME_PATTERN), parse_timestamp_ntz(timestamp_str))


def extract_field_value(text: Column, name: str) -> Column:
    """Extract the value between `` name=`` and the next space."""
    return F.substring_index(F.substring_index(text, f" {name}=", -1), " ", 1)
