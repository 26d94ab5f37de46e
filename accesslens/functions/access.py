"""Classification of audit access types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access types the authorization plug-ins emit, as they appear in the reports.
ACCESS_TYPES = ["read", "write", "execute", "select", "update", "create", "drop", "alter"]
# Access types that read data, and those that change data or metadata.
READ_ACCESS = ["read", "execute", "select"]
WRITE_ACCESS = ["write", "update", "create", "drop", "alter"]


def normalised_access(access: Column) -> Column:
    return F.lower(access)


def is_write(access: Column) -> Column:
    """True for write-like access, compared ignoring case; false for null."""
    return F.coalesce(F.lower(access).isin(WRITE_ACCESS), F.lit(False))


def access_kind(access: Column) -> Column:
    """'read', 'write' or 'other' (null access is 'other')."""
    a = F.lower(access)
    return F.when(a.isin(READ_ACCESS), "read").when(a.isin(WRITE_ACCESS), "write").otherwise("other")
