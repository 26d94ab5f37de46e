"""Path normalisation and literal prefix tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_slashes(path: Column) -> Column:
    """Remove every trailing '/' (used for matching only; '/' and '//' become '')."""
    return F.rtrim(path, F.lit("/"))


def starts_with_literal(text: Column, prefix: Column) -> Column:
    """Literal, case-sensitive prefix test; null text never matches.

    Unlike ``LIKE``, '_' and '%' in the prefix have no special meaning.
    """
    return text.isNotNull() & (text.substr(F.lit(1), F.length(prefix)) == prefix)


def segment_prefixes(path: Column) -> Column:
    """All prefixes of ``path`` that end just before a '/' or at the end.

    '/a/b/c' gives ['', '/a', '/a/b', '/a/b/c'].  These are the only
    prefixes that can match on a path-segment boundary.
    """
    parts = F.split(path, "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda k: F.array_join(F.slice(parts, 1, k), "/"),
    )


# A filesystem scheme and authority at the start of a path, such as 'hdfs://nameservice1'.
SCHEME_AUTHORITY_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*"


def loose_path(path: Column) -> Column:
    """Path without scheme and authority, lower-cased (for near-miss diagnostics only)."""
    return F.lower(F.regexp_replace(path, SCHEME_AUTHORITY_PATTERN, ""))
