"""Word and fold definitions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
NOT_WORD = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null reads as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def word_array(text: Column) -> Column:
    """Words between ASCII white space, in order; an empty text has none."""
    return F.array_remove(F.split(text, NOT_WORD), "")


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row key, from 0 to ``folds - 1``; null keys are in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))
