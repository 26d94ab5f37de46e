"""Find benchmark items in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed
placeholders.  Windows of template words are hash-joined with those of the
benchmark.  An inserted or left out word shifts all that follows, so the
matches of nearby alignments are added up.  A re-parameterised item is only
believed when its slots are filled consistently: the same value in the item
always meets the same value in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 8
LEAST_COVERAGE = 0.3
#: So many matching words in a row are a leak, however long the item is.
LEAST_RUN = 30
#: Alignments of an item that start within this share of its length belong to one place.
NEARBY = 0.5
#: Places are compared in this many parts of an item's length.
PARTS = 1_000_000
BROADCAST_ROWS = 1_000_000
#: Words of a document whose windows are looked up together, at least.
BLOCK = 1024

UNITS = (
    "kg g mg lb lbs oz km m cm mm mile miles foot feet inch inches meter meters metre metres liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars euro euros pound pounds cent cents percent degrees"
).split()

#: Marks a word as a name; a control character, so that it cannot be part of a word.
NAME_MARK = "\x01"


def marked_words(text: Column) -> Column:
    """Words joined by single spaces, with names marked and numbers and names in one piece.

    A name is a run of capitalised words that does not start a sentence or a line.
    Words all in capitals are none, since whole texts can be set that way.
    """
    whole_numbers = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\d)[.,](?=\d)", "_")
    named = F.regexp_replace(whole_numbers, r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", NAME_MARK)
    joined = F.regexp_replace(named, r"(\x01[\p{L}\p{M}\p{N}_]+) (?=\x01)", "$1_")
    return F.trim(F.regexp_replace(joined, r"[^\p{L}\p{M}\p{N}_\x01]+", " "))


def template(marked: Column) -> Column:
    """``marked`` words in lower case with ``<name>``, ``<number>`` and ``<unit>`` for what may change."""
    slots = F.regexp_replace(marked, r"\x01\S+", "<name>")
    slots = F.regexp_replace(slots, r"(?<!\S)\d\S*", "<number>")
    units = "|".join(UNITS)
    return F.lower(F.regexp_replace(slots, rf"(?<=<number> )(?i:{units})(?!\S)", "<unit>"))


def _word_list(joined: Column) -> Column:
    return F.array_remove(F.split(joined, " "), "")


def _windows(words: Column, width: Column | int, window: int) -> Column:
    """Hash of every run of ``width`` words, at most ``window``, in order; none when there are fewer words."""
    last = F.size(words) - width
    # Words are read one by one: slices would copy the whole text for each window.
    every = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *(F.when(F.lit(j) < width, F.get(words, i + j)) for j in range(window))))
    return F.when(last >= 0, every).otherwise(F.array().cast("array<bigint>"))


def _key(values: Column) -> Column:
    """Hash of the window's own words where it has to match verbatim, else 0."""
    return F.when(F.col("verbatim"), F.xxhash64(F.lower(F.array_join(values, " ")))).otherwise(F.lit(0).cast("long"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Template windows of every item with their place, width and the item's own values.

    Items shorter than ``window`` words have one window of their own length.
    Windows that are mostly placeholders would match any table of figures;
    they are ``verbatim``, and their ``key`` stands for their words and values.
    """
    items = benchmark.select("item_id", marked_words(F.col("text")).alias("marked")).select(
        "item_id", _word_list(F.col("marked")).alias("item_words"), _word_list(template(F.col("marked"))).alias("words")
    ).where(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(window)))
    placed = items.select(
        "item_id", "width", "item_words", "words", F.posexplode(_windows(F.col("words"), F.col("width"), window)).alias("item_at", "hash")
    )
    inside = F.slice("words", F.col("item_at") + 1, F.col("width"))
    literal = F.filter(inside, lambda w: ~w.isin("<name>", "<number>", "<unit>"))
    return placed.select(
        "item_id", "width", "item_at", "hash", (F.size(literal) * 2 < F.col("width")).alias("verbatim"),
        F.slice("item_words", F.col("item_at") + 1, F.col("width")).alias("item_values"), F.size("words").alias("item_size"),
    ).withColumn("key", _key(F.col("item_values")))


def _joined_names(words: Column) -> Column:
    """How many words of names were joined to the one before them."""
    return F.size(F.split(words, "_" + NAME_MARK)) - 1


def blocks(documents: DataFrame, length: int, window: int = WINDOW) -> DataFrame:
    """Documents in blocks of ``length`` words, so that no window carries a long text.

    ``words`` are the template words of a block and of the first windows' rest
    in the next one; ``marked`` are the same words as marked, after those of
    the block before, ``lead`` in number.  ``more_names`` counts the joined
    names before ``marked``.
    """
    listed = documents.select("doc_id", marked_words(F.col("text")).alias("marked")).select(
        "doc_id", _word_list(F.col("marked")).alias("marked"), _word_list(template(F.col("marked"))).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(length))
    counted = listed.withColumn("names", F.transform(starts, lambda at: _joined_names(
        F.array_join(F.slice("marked", at + 1, length), " "))))

    def block(at: Column) -> Column:
        lead = F.least(at, F.lit(length))
        earlier = F.slice("names", F.lit(1), F.greatest((at / length).cast("int") - 1, F.lit(0)))
        return F.struct(
            at.alias("start"), lead.alias("lead"), F.slice("words", at + 1, length + window - 1).alias("words"),
            F.array_join(F.slice("marked", at - lead + 1, lead + length + window - 1), " ").alias("marked"),
            F.aggregate(earlier, F.lit(0), lambda total, n: total + n).alias("more_names"))

    return counted.select("doc_id", F.explode(F.transform(starts, block)).alias("block")).select("doc_id", "block.*")


def _longest_run(places: Column) -> Column:
    """Length of the longest run of consecutive numbers in sorted distinct ``places``."""
    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("length"), F.lit(0).alias("longest"))

    def step(run: Column, place: Column) -> Column:
        length = F.when(place == run["last"] + 1, run["length"] + 1).otherwise(1)
        return F.struct(place.alias("last"), length.alias("length"), F.greatest(run["longest"], length).alias("longest"))

    return F.aggregate(places, start, step, lambda run: run["longest"])


def _consistent(slots: Column) -> Column:
    """Whether every value of the item in distinct ``slots`` meets a single value of the document."""
    return F.size(F.array_distinct(slots["item_values"])) == F.size(slots)


def _added_up(alignments: Column) -> Column:
    """Item words covered by ``alignments``, the best first, with the slots that they fill.

    Each word of the item and of the document counts once, and an alignment
    whose slots contradict those of better ones adds nothing.
    """
    words, slots = "array<int>", "array<struct<item_values:string,values:string>>"
    none = F.struct(F.array().cast(words).alias("covered"), F.array().cast(words).alias("used"), F.array().cast(slots).alias("slots"))

    def step(so_far: Column, more: Column) -> Column:
        new = F.filter(more["covered"], lambda i: ~F.array_contains(so_far["covered"], i)
                       & ~F.array_contains(so_far["used"], i + more["first_word"]))
        filled = F.array_union(so_far["slots"], more["slots"])
        added = F.struct(
            F.concat(so_far["covered"], new).alias("covered"),
            F.concat(so_far["used"], F.transform(new, lambda i: i + more["first_word"])).alias("used"), filled.alias("slots"))
        return F.when((F.size(new) > 0) & _consistent(filled), added).otherwise(so_far)

    return F.aggregate(alignments, none, step)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_coverage: float = LEAST_COVERAGE,
    least_run: int = LEAST_RUN,
) -> DataFrame:
    """Benchmark items found in documents: one row per document, item and place.

    Returns ``doc_id``, ``item_id``, ``first_word`` (where the item starts, or
    would start, among the document's words), ``coverage`` (share of the
    item's words inside matching windows) and ``same_values`` (false for a
    re-parameterised item).  Matches with inconsistent slots are left out, and
    those below ``least_coverage`` unless ``least_run`` words match in a row.  Null and empty texts and items match
    nothing; repeated documents are reported once.
    """
    sought = benchmark_windows(benchmark, window)
    widths = sorted(r[0] for r in sought.select("width").distinct().collect())
    small = sought.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    longest = sought.agg(F.max("item_size")).first()[0] or 0
    templates = sought.select("width", "hash", "verbatim").distinct()
    sought, templates = (F.broadcast(sought), F.broadcast(templates)) if small else (sought, templates)
    texts = blocks(documents.where(F.col("text").isNotNull()), max(BLOCK, longest), window)
    found = None
    for width in widths:
        of_width = templates.where(F.col("width") == width).drop("width")
        hashes = F.posexplode(_windows(F.col("words"), width, width)).alias("at", "hash")
        if small:
            alike = texts.select("doc_id", "start", "lead", "marked", "more_names", hashes).join(of_width, "hash")
        else:
            # Only hashes are shuffled with the benchmark's; those that match meet their texts again.
            places = texts.select(F.col("doc_id").alias("_id"), F.col("start").alias("_start"), hashes).join(of_width, "hash").distinct()
            alike = texts.join(places, (F.col("doc_id").eqNullSafe(F.col("_id"))) & (F.col("start") == F.col("_start")))
        words = _word_list(F.col("marked"))
        values = F.slice(words, F.col("lead") + F.col("at") + 1, width)
        before = F.array_join(F.slice(words, F.lit(1), F.greatest(F.col("lead") + F.col("at") - F.col("item_at"), F.lit(0))), " ")
        matched = alike.withColumn("key", _key(values)).drop("verbatim").join(sought.where(F.col("width") == width), ["hash", "key"]).select(
            "doc_id", "item_id", "item_at", "item_size", "item_values", "width", "verbatim",
            (F.col("start") + F.col("at") - F.col("item_at")).alias("first_word"), values.alias("values"),
            (F.col("more_names") + _joined_names(before)).alias("more_names"),
        )
        found = matched if found is None else found.unionByName(matched)
    if found is None:
        return documents.select("doc_id", F.lit(0).alias("item_id"), F.lit(0).alias("first_word"),
                                F.lit(0.0).alias("coverage"), F.lit(True).alias("same_values")).limit(0)
    slots = F.filter(F.arrays_zip("item_values", "values"), lambda pair: ~F.col("verbatim") & pair["item_values"].rlike(r"^[\x01\d]"))
    covered = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.col("item_at") + i)
    aligned = (
        found.select("doc_id", "item_id", "first_word", "item_size", "more_names", slots.alias("slots"), covered.alias("covered"))
        .groupBy("doc_id", "item_id", "first_word", "item_size")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("covered")))).alias("covered"),
            F.min("more_names").alias("more_names"),
        )
        .where(_consistent(F.col("slots")))
        .withColumn("long_run", _longest_run(F.col("covered")) >= least_run)
    )
    in_lengths = F.floor(F.col("first_word").cast("long") * PARTS / F.col("item_size"))
    around = Window.partitionBy("doc_id", "item_id").orderBy(in_lengths).rangeBetween(-int(NEARBY * PARTS), int(NEARBY * PARTS))
    # Sorts those with a long run first, then by coverage and place.
    alignment = F.struct((~F.col("long_run")).alias("short"), (-F.size("covered")).alias("rank"), "first_word", "covered", "slots")
    return (
        aligned.withColumn("nearby", F.array_sort(F.collect_list(alignment).over(around)))
        .where(F.col("nearby")[0]["first_word"] == F.col("first_word"))
        .withColumn("whole", _added_up(F.col("nearby")))
        .withColumn("coverage", F.size("whole.covered") / F.col("item_size"))
        .where((F.col("coverage") >= least_coverage) | F.col("long_run"))
        .select("doc_id", "item_id", (F.col("first_word") + F.col("more_names")).alias("first_word"), "coverage",
                F.forall("whole.slots", lambda s: s["item_values"] == s["values"]).alias("same_values"))
    )
