"""Schema adaptation: choose columns from whatever an open input schema holds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType


# Columns that may already carry the database or table name on an audit
# record, in order of precedence; the catalog's names come last.
DB_NAME_CANDIDATES = ["db_name", "database", "db", "dbname"]
TABLE_NAME_CANDIDATES = ["table_name", "table", "tbl", "tablename"]


def quoted(name: str) -> Column:
    """Column for a top-level name, even if it contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> None:
    """Fail, naming the missing columns in sorted order, unless all are present.

    Names are compared ignoring case.  Looks only at the schema; runs no job.
    """
    present = {c.lower() for c in df.columns}
    missing = sorted({r.lower() for r in required} - present)
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def lowercase_columns(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Rename every column to lower case, optionally keeping only ``keep``.

    When several headers differ only in case, the first one wins.
    """
    chosen: dict[str, str] = {}
    for c in df.columns:
        chosen.setdefault(c.lower(), c)
    names = keep if keep is not None else list(chosen)
    return df.select(*[quoted(chosen[n]).alias(n) for n in names])


def field_type(schema: StructType, dotted: str) -> DataType | None:
    """Type of a nested field such as 'hadoop.application.allocated.mb', or None."""
    current: DataType = schema
    for part in dotted.split("."):
        if not isinstance(current, StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def nested_field(df: DataFrame, dotted: str, as_type: str | None = None) -> Column:
    """The nested field if the schema has it, else a typed null.

    Works when a struct along the way is missing or has a different type.
    """
    dtype = field_type(df.schema, dotted)
    if dtype is None:
        return F.lit(None).cast(as_type or "string")
    c = F.col(".".join("`" + p + "`" for p in dotted.split(".")))
    return c.cast(as_type) if as_type else c


def resolve_path_column(df: DataFrame, path_column: str = "resource_path") -> DataFrame:
    """Make sure ``path_column`` exists as a top-level string column.

    Uses the named column if present; a dotted name may point into a struct;
    otherwise the ``path`` field of a ``resource`` struct; otherwise null.
    The column stays in the output.
    """
    if path_column in df.columns:
        return df
    if "." in path_column and field_type(df.schema, path_column) is not None:
        value = nested_field(df, path_column, "string")
    elif isinstance(field_type(df.schema, "resource"), StructType):
        value = nested_field(df, "resource.path", "string")
    else:
        value = F.lit(None).cast(StringType())
    return df.withColumn(path_column, value)


def present_names(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Those of ``names`` that are columns, in the order given."""
    return [name for name in names if name in df.columns]


def first_present(df: DataFrame, candidates: Sequence[str], fallback: Column) -> Column:
    """Per row, the first non-null of the candidate columns present, then ``fallback``.

    Values are compared as text, so mixed input types cannot fail.
    """
    cols = [quoted(c).cast("string") for c in present_names(df, candidates)]
    return F.coalesce(*cols, fallback.cast("string"))


def require_column(df: DataFrame, name: str) -> None:
    if name not in df.columns:
        raise ValueError(f"input has no column {name!r}; columns are {df.columns}")
