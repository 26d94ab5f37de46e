"""Mix text sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each filled by one block of words.  Every
source is cut into blocks of equal length and gets as many slots as its target
holds such blocks, whatever the size of the other sources.  The slots of a
source are a stretch of whole numbers, put in the order of the van der Corput
sequence, so every stretch of the mix has nearly the target proportions.  The
``r``-th slot of a source takes the ``r``-th block of that source's shuffled
words, starting over when they are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHUFFLE_BUCKETS = 1024
LOOKUP_BINS = 1024
SLOT_CHUNK = 4096
LEAST_SLOTS = 1 << 17
#: Blocks of a small source; its share of the mix is off by at most half a block.
LEAST_BLOCKS = 100


def source_targets(source_sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Add ``target`` words to rows of ``source`` and ``source_size``.

    Sources in code point order, null last, get ``weights`` in turn and share
    the sum of all sizes by weight.  A target stops at ``most_repeats`` times
    its source's size; the excess goes to the others by weight until none is
    above.  This works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = source_sizes.withColumn("weight", weight).withColumn("limit", most_repeats * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def cut_into_blocks(targets: DataFrame, block_words: int, most_repeats: int) -> DataFrame:
    """Add to every source its number of ``blocks``, their length and the ``uses`` of blocks that meet its target.

    The first ``n_longer`` blocks have one word more than the ``length`` of the others.
    """
    size = F.col("source_size")
    blocks = F.greatest(F.ceil(size / block_words), F.least(size, F.lit(LEAST_BLOCKS)), F.lit(1))
    uses = F.round(F.col("target") * F.col("blocks") / size).cast("long")
    return (
        targets.withColumn("blocks", blocks.cast("long"))
        .withColumn("length", F.greatest(F.floor(size / F.col("blocks")), F.lit(1)))
        .withColumn("n_longer", F.when(size > 0, size % F.col("blocks")).otherwise(0))
        .withColumn("uses", F.when(size > 0, F.least(F.greatest(uses, F.lit(1)), most_repeats * F.col("blocks"))).otherwise(0))
    )


def block_start(block: Column) -> Column:
    """First word of a block, by the columns of ``cut_into_blocks``."""
    return block * F.col("length") + F.least(block, F.col("n_longer"))


def block_of(word: Column) -> Column:
    """Block that holds a word, by the columns of ``cut_into_blocks``."""
    longer = F.col("n_longer") * (F.col("length") + 1)
    return F.when(word < longer, F.floor(word / (F.col("length") + 1))).otherwise(
        F.col("n_longer") + F.floor((word - longer) / F.col("length")))


def van_der_corput(k: Column, bits: int) -> Column:
    """Place of ``k`` in the base-2 van der Corput sequence of ``bits`` binary digits: the digits of ``k`` mirrored."""
    return F.conv(F.reverse(F.lpad(F.bin(k), bits, "0")), 2, 10).cast("long")


def schedule(cut: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``source`` and ``rank`` (from 0, within the source) of all ``slots`` of the mix.

    Slots give the order of the mix; some numbers are left out.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    width = max(1, -(-slots // LOOKUP_BINS))
    stretches = (
        cut.where("uses > 0")
        .withColumn("high", F.sum("uses").over(order))
        .withColumn("low", F.col("high") - F.col("uses"))
        .select(
            "source", "low", "high",
            F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("bin"),
        )
    )
    points = cut.sparkSession.range(slots).select(F.col("id").alias("point"), F.floor(F.col("id") / width).alias("bin"))
    filled = (
        points.join(stretches, "bin")
        .where((F.col("low") <= F.col("point")) & (F.col("point") < F.col("high")))
        .select(van_der_corput(F.col("point"), max(1, (slots - 1).bit_length())).alias("slot"), "source")
        .withColumn("chunk", F.floor(F.col("slot") / SLOT_CHUNK))
    )
    return _running(filled, F.lit(1), "chunk", ["slot"], "rank")


def _running(rows: DataFrame, amount: Column, part: str, order: list[str], name: str) -> DataFrame:
    """Sum of ``amount`` over the rows of the same source before each row, as ``name``.

    Sums per part come first, so no task needs all rows of a large source.
    """
    rows = rows.withColumn("_amount", amount.cast("long"))
    before = Window.partitionBy("source").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", part).agg(F.sum("_amount").alias("_sum")).select(
        F.col("source").alias("_source"), F.col(part).alias("_part"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
    )
    within = Window.partitionBy("source", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col(part) == F.col("_part")))
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_amount", "_source", "_part", "_start", "_within", part)
    )


def mix_sources(
    sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3, block_words: int = 2048, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of documents given as ``doc_id``, ``source`` and ``size`` (words).

    Returns the documents with ``source_size``, their source's ``target`` and
    ``taken``, the words that the mix takes from them with repeats, and the
    schedule: ``slot``, ``source``, ``block``, its first word among the source's
    shuffled words and its length in words.  Blocks are shorter than
    ``block_words`` in a corpus of fewer than ``LEAST_SLOTS`` full blocks and
    in sources of fewer than ``LEAST_BLOCKS``.  No document is taken more than
    ``most_repeats`` times.  Empty documents are taken with 0 words, repeated
    rows count as documents of their own, and an empty table gives an empty
    plan.  The same input and seed give the same mix.
    """
    documents = sized.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats)
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    block = max(1, min(block_words, total // LEAST_SLOTS))

    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    shuffled = documents.withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(SHUFFLE_BUCKETS)))
    placed = _running(shuffled, F.col("size"), "bucket", ["order", "doc_id", "size"], "start").drop("order")

    cut = cut_into_blocks(targets, block, most_repeats)
    keyed = cut.withColumnRenamed("source", "_source")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    rank = F.col("rank") % F.col("blocks")
    slots = schedule(cut, cut.agg(F.sum("uses")).first()[0] or 0).join(keyed, same_source).select(
        "slot", "source", rank.alias("block"), block_start(rank).alias("first_word"),
        (F.col("length") + (rank < F.col("n_longer")).cast("int")).alias("block_words"),
    )
    times = slots.groupBy(F.col("source").alias("_source"), F.col("block").alias("_block")).agg(
        F.count(F.lit(1)).alias("times")
    )
    end = F.col("start") + F.col("size")
    pieces = placed.join(keyed, same_source).drop("_source").withColumn(
        "block", F.explode(F.sequence(block_of(F.col("start")), block_of(F.greatest(end - 1, "start"))))
    )
    overlap = F.least(end, block_start(F.col("block") + 1)) - F.greatest(F.col("start"), block_start(F.col("block")))
    taken = (
        pieces.join(times, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
        .groupBy("doc_id", "source", "size", "start", "source_size", "target")
        .agg(F.sum(F.coalesce("times", F.lit(0)) * overlap).alias("taken"), F.count(F.lit(1)).alias("n"))
    )
    copies = F.when(F.col("size") == 0, F.col("n").cast("int")).otherwise(1)  # equal empty rows share one start
    plan = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select(
        "doc_id", "source", "size", "source_size", "target", "taken")
    return plan, slots
