"""Attribution of accessed paths to catalog entries by literal prefix.

A per-row scan of the catalog costs one prefix test per catalog entry per
record.  Here the lookup is a pair of equi-joins instead:

1. Take the distinct lookup keys: the path without trailing '/', cut to the
   longest catalog prefix (nothing after it can affect the match).  Map-side
   partial aggregation shrinks the records to their keys before any shuffle.
2. A matching prefix is a prefix of the key, so its folder (everything up to
   its last '/') is one of the key's own folders.  Each key is paired with
   its folders (one row per path depth) and equi-joined to the catalog's
   folders, each carrying the distinct lengths of the prefixes inside it.
3. Each key and length gives one candidate ``substr(key, 1, n)``, equi-joined
   to the canonical prefixes.  Only lengths that occur under the key's own
   folders are tried, a few per key however large the catalog is.
   Adaptive execution broadcasts the catalog sides when their measured size
   allows it and shuffles otherwise.
4. Keep one entry per key (the smallest ``first_line``), then join the
   result back to the records on the key.

Records without a path are spread over the shuffle (see
``attach_first_match``); hot paths are split by adaptive skew-join handling
of the record side; the key side holds one row per distinct key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from accesslens.functions.paths import segment_prefixes, strip_trailing_slashes

MATCH = "_match"
_KEY = "_path_key"
_JOIN = "_join_key"
# Number of spread values for records without a lookup key.
NO_KEY_SPREAD = 1024


def longest_prefix(canonical: DataFrame) -> int:
    """Length of the longest canonical prefix (0 for an empty catalog); one
    number, so it is safe to bring to the driver and fix in the plan."""
    return canonical.agg(F.coalesce(F.max(F.length("prefix")), F.lit(0))).first()[0]


def _folder(path: Column) -> Column:
    """Everything up to and including the last '/', or '' when there is none."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def _folders_of(key: Column) -> Column:
    """'' and every prefix of ``key`` that ends with '/'."""
    parts = F.split(key, "/", -1)
    folders = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")),
    )
    return F.array_union(F.array(F.lit("")), folders)


def folder_lengths(canonical: DataFrame) -> DataFrame:
    """Per catalog folder, the distinct lengths of the prefixes inside it
    (bounded by the longest prefix)."""
    return canonical.groupBy(_folder(F.col("prefix")).alias("_folder")).agg(
        F.collect_set(F.length("prefix")).alias("_lengths")
    )


def _entry_struct(fields: Sequence[str]) -> Column:
    # first_line leads the struct so that min() picks the earliest entry.
    return F.struct("first_line", *[f for f in fields if f != "first_line"])


def match_key(path: Column, max_length: int) -> Column:
    """What a first-match lookup depends on: the path without trailing '/',
    cut to the longest catalog prefix.  Paths sharing it match alike, so the
    lookup runs once per key (files of one folder often share it)."""
    return strip_trailing_slashes(path).substr(F.lit(1), F.lit(max_length))


def first_match_by_key(keys: DataFrame, canonical: DataFrame,
                       fields: Sequence[str] = ("prefix", "db_name", "table_name")) -> DataFrame:
    """For each distinct ``_path_key`` of ``keys``: ``(_path_key, _match)``.

    ``_match`` is a struct ``(first_line, *fields)`` of the catalog entry with
    the smallest first line whose prefix is a literal prefix of the key;
    keys without a match are left out.
    """
    distinct_keys = _spread(keys.select(_KEY).where(F.col(_KEY).isNotNull() & (F.col(_KEY) != "")).distinct())
    key_folders = distinct_keys.select(_KEY, F.explode(_folders_of(F.col(_KEY))).alias("_folder"))
    candidates = (
        key_folders.join(folder_lengths(canonical), "_folder")
        .select(_KEY, F.explode("_lengths").alias("_n"))
        .where(F.col("_n") <= F.length(_KEY))
        .select(_KEY, F.col(_KEY).substr(F.lit(1), F.col("_n")).alias("prefix"))
    )
    entries = canonical.select("prefix", _entry_struct(fields).alias("_entry"))
    return candidates.join(entries, "prefix").groupBy(_KEY).agg(F.min("_entry").alias(MATCH))


def first_match_by_path(paths: DataFrame, path_col: str, canonical: DataFrame,
                        fields: Sequence[str] = ("prefix", "db_name", "table_name"),
                        longest: int | None = None) -> DataFrame:
    """For each distinct value of ``path_col`` with a match: ``(path_col, _match)``.

    The match is the catalog entry with the smallest first line whose prefix
    is a literal prefix of the path with trailing '/' removed.
    """
    longest = longest_prefix(canonical) if longest is None else longest
    distinct_paths = paths.select(path_col).where(norm_ok(F.col(path_col))).distinct()
    if not longest:
        empty = canonical.select(_entry_struct(fields).alias(MATCH)).schema[MATCH].dataType
        return distinct_paths.select(path_col, F.lit(None).cast(empty).alias(MATCH)).where(F.lit(False))
    keyed = distinct_paths.withColumn(_KEY, match_key(F.col(path_col), longest))
    hits = first_match_by_key(keyed, canonical, fields)
    return keyed.join(hits, _KEY).select(path_col, MATCH)


def _spread(distinct_paths: DataFrame) -> DataFrame:
    """Hash-partition distinct paths by path before the candidate expansion.

    The expansion multiplies each key by its folders and their lengths, so
    it must not run in the few partitions adaptive execution would coalesce
    a small distinct set into.  An explicit partition count (the adaptive
    initial partition number when set, else the shuffle partitions) is kept;
    partitioning by a hash of the path keeps this exchange from being merged
    into the distinct's own.  Only the (few) hits are shuffled again later.
    """
    conf = distinct_paths.sparkSession.conf
    initial = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    n = int(initial or conf.get("spark.sql.shuffle.partitions"))
    return distinct_paths.repartition(n, F.xxhash64(_KEY))


def norm_ok(path: Column) -> Column:
    """Paths that can match at all: not null and not only slashes."""
    return path.isNotNull() & (strip_trailing_slashes(path) != "")


# Narrow columns that identify a record, tried in order to spread records
# without a lookup key; hashing one of them keeps the scan's column pruning.
SPREAD_COLUMNS = ["event_id", "doc_id", "id"]


def _spread_value(df: DataFrame, spread_by: Sequence[str] | None = None) -> Column:
    """A value in [0, NO_KEY_SPREAD) hashed from ``spread_by``, else from the
    first identifying column present, else from all top-level scalar columns."""
    names = list(spread_by) if spread_by else [c for c in SPREAD_COLUMNS if c in df.columns][:1]
    if not names:
        names = [f.name for f in df.schema.fields if not isinstance(f.dataType, (ArrayType, MapType, StructType))]
    if not names:
        return F.lit(0).cast("bigint")
    return F.pmod(F.xxhash64(*[F.col("`" + n.replace("`", "``") + "`") for n in names]), F.lit(NO_KEY_SPREAD))


def attach_first_match(df: DataFrame, path_col: str, canonical: DataFrame,
                       fields: Sequence[str] = ("prefix", "db_name", "table_name"),
                       longest: int | None = None, spread_by: Sequence[str] | None = None) -> DataFrame:
    """Add a ``_match`` struct column (null when nothing matches) to every row.

    Row count and all other columns are preserved; rows need no unique key.
    """
    longest = longest_prefix(canonical) if longest is None else longest
    if not longest:
        empty = canonical.select(_entry_struct(fields).alias(MATCH)).schema[MATCH].dataType
        return df.withColumn(MATCH, F.lit(None).cast(empty))
    keyed = df.withColumn(_KEY, match_key(F.col(path_col), longest))
    hits = first_match_by_key(keyed, canonical, fields)
    # Records without a lookup key (no path: every SQL-service record) cannot
    # match.  They join on the empty key, which no hit has, paired with a
    # spread value hashed from a narrow identifying column, so they scatter
    # over the shuffle instead of piling into the one partition a null key
    # would hash to.  The hash is deterministic, so filters on the result
    # still reach the scan, and it reads one narrow column.  Key and spread form one struct so that both drive the
    # hash partitioning.
    nokey = F.col(_KEY).isNull() | (F.col(_KEY) == "")
    left_key = F.struct(
        F.when(nokey, F.lit("")).otherwise(F.col(_KEY)).alias("k"),
        F.when(nokey, _spread_value(df, spread_by)).otherwise(F.lit(-1)).alias("s"),
    )
    records = keyed.withColumn(_JOIN, left_key).drop(_KEY)
    hits = hits.select(F.struct(F.col(_KEY).alias("k"), F.lit(-1).cast("bigint").alias("s")).alias(_JOIN), MATCH)
    return records.join(hits, _JOIN, "left").drop(_JOIN)


def longest_segment_match_by_path(paths: DataFrame, path_col: str, canonical: DataFrame,
                                  fields: Sequence[str] = ("prefix", "db_name", "table_name")) -> DataFrame:
    """For each distinct path, the longest prefix ending on a segment boundary.

    A prefix p matches path q when q without trailing '/' equals p or starts
    with p + '/'.  The candidates are therefore the segment prefixes of q, so
    no catalog lengths are needed.  Paths without a match are left out.
    """
    distinct_paths = _spread(paths.select(F.col(path_col).alias(_KEY)).where(norm_ok(F.col(_KEY))).distinct())
    candidates = distinct_paths.select(
        _KEY, F.explode(segment_prefixes(strip_trailing_slashes(F.col(_KEY)))).alias("prefix")
    ).where(F.col("prefix") != "")
    entries = canonical.select("prefix", F.struct(F.length("prefix").alias("_len"), *fields).alias("_entry"))
    return (
        candidates.join(entries, "prefix")
        .groupBy(_KEY)
        .agg(F.max("_entry").alias(MATCH))
        .withColumnRenamed(_KEY, path_col)
    )


def shadowed_entries(canonical: DataFrame) -> DataFrame:
    """Entries that an earlier entry's prefix already covers, so they never win.

    Each canonical prefix is looked up like a path, among the shorter
    prefixes under its own folders; of those with a smaller first line, the
    earliest is reported.
    """
    me = canonical.select("prefix", "first_line", "db_name", "table_name")
    own = me.select(F.col("prefix").alias("_own"), F.col("first_line").alias("_own_line"))
    candidates = (
        own.select("_own", "_own_line", F.explode(_folders_of(F.col("_own"))).alias("_folder"))
        .join(folder_lengths(canonical), "_folder")
        .select("_own", "_own_line", F.explode("_lengths").alias("_n"))
        .where(F.col("_n") < F.length("_own"))
        .select("_own", "_own_line", F.col("_own").substr(F.lit(1), F.col("_n")).alias("prefix"))
    )
    hits = (
        candidates.join(canonical.select("prefix", "first_line"), "prefix")
        .where(F.col("first_line") < F.col("_own_line"))
        .groupBy("_own")
        .agg(F.min(F.struct("first_line", "prefix")).alias("_by"))
    )
    return me.join(hits, me["prefix"] == hits["_own"]).select(
        "prefix", "first_line", "db_name", "table_name",
        F.col("_by.prefix").alias("shadowed_by_prefix"),
        F.col("_by.first_line").alias("shadowed_by_line"),
    )
