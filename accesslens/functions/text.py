"""Patterns that pull facts out of log messages and statement text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JVM pause reports written by the service pause monitor.
JVM_PAUSE_PATTERN = r"JVM pause of about ([0-9]+) ms"

# Container state changes logged by worker node managers; groups are the
# five numeric fields of the container id and the new state.
CONTAINER_TRANSITION_PATTERN = (
    r"Container container_e([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+) went from RUNNING to ([A-Z_]+)"
)

# Slow disk writes reported by storage hosts: duration, then the volume.
SLOW_DISK_WRITE_PATTERN = r"Slow disk write took ([0-9]+) ms(?s:.*?) on volume (\S*)"

# First word of a SQL statement after leading white space.
STATEMENT_KIND_PATTERN = r"^\s*([A-Za-z]+)"

# A date partition folder inside a path: '/dt=' then ten characters, then '/' or the end.
DATE_PARTITION_PATTERN = r"/dt=(.{10})(/|$)"


def extract(text: Column, pattern: str, group: int) -> Column:
    """Group ``group`` of the first match, or null when the pattern does not occur."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def message_template(message: Column) -> Column:
    """First line of a message with every run of ASCII digits replaced by '#'."""
    first_line = F.regexp_extract(message, r"^[^\n]*", 0)
    return F.regexp_replace(first_line, r"[0-9]+", "#")


def statement_kind(statement: Column) -> Column:
    """Upper-cased first word of a statement, '' when it does not start with a letter."""
    return F.upper(F.regexp_extract(statement, STATEMENT_KIND_PATTERN, 1))
