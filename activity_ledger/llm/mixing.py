"""Mixing sources to target weights.

A training mix reads each source a number of times.  Targets start in
proportion to the sources' weights; a source whose target would repeat it
more than ``max_epochs`` times stops there, and the excess goes to the others
by weight until no target is above its limit.

With caps ``c`` and weights ``w`` the final targets are ``min(c, w * level)``
for one common level, as water finds its height in vessels of different
depth.  Sorting the sources by ``c / w`` gives that level from running sums,
so nothing is iterated.

Each source is then read as many whole times as its target holds.  The words
still missing come from one more, partial reading: documents are ordered by a
seeded hash and taken from the front until the target is met, to within half
of the last document.  The cut is first located in a histogram of the hashes
and then refined within one of its bins, so no task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_ledger.llm.tables import keep

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 62
BIN_BITS = 12


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weight the sources of a (source, ...) table in name order, NULL last, repeating ``weights``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(cycle, place % len(weights)))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight), one row per source.

    The targets add up to the sum of the sizes.  Only this table, with three
    values per source, is sorted in one task.
    """
    every = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("total", F.sum("source_size").over(every))
        .withColumn("weights", F.sum("weight").over(every))
        .withColumn("level", (F.col("total") - spent) / (F.col("weights") - used))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every)))
        .drop("cap", "total", "weights", "level")
    )


def draw(seed: int, *columns: Column) -> Column:
    """A seeded hash of a document in [0, 2**62)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - HASH_BITS)


def plan_mix(sized: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """How often each source is read.

    Takes (source, size, draw) per document and returns one row per source:
    source_size, target, the number of whole readings, and the largest draw
    that the partial reading takes (NULL if it takes none).
    """
    bins = (
        sized.groupBy("source", F.shiftright("draw", HASH_BITS - BIN_BITS).alias("bin"))
        .agg(F.sum("size").alias("size"))
    )
    bins = keep(bins, "mix-bins")
    sizes = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (
        water_fill(cyclic_weights(sizes, weights), max_epochs)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    targets = keep(targets, "mix-targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    # The bin in which the running size passes the missing words.
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    reached = bins.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
    cut_bin = (
        reached.join(targets.where("missing >= 0.5"), same(reached, targets))
        .where((F.col("before") <= F.col("missing")) & (F.col("before") + F.col("size") > F.col("missing")))
        .select(reached["source"], F.col("bin"), (F.col("missing") - F.col("before")).alias("missing"))
    )
    # Within that bin, the last document of which at least half is still missing.
    order = Window.partitionBy("source").orderBy("draw", "size")
    inside = (
        sized.join(cut_bin, same(sized, cut_bin) & (F.shiftright(sized["draw"], HASH_BITS - BIN_BITS) == cut_bin["bin"]))
        .select(sized["source"], "bin", "draw", "size", "missing")
        .withColumn("upto", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    last = inside.groupBy("source", "bin").agg(
        F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("missing"), F.col("draw"))).alias("draw")
    )
    before_bin = F.shiftleft(F.col("bin").cast("long"), HASH_BITS - BIN_BITS) - 1
    cuts = last.select("source", F.coalesce("draw", before_bin).alias("last_draw"))
    plan = targets.join(cuts, same(targets, cuts), "left").select(
        targets["source"], "source_size", "target", "whole", "last_draw"
    )
    return keep(plan, "mix-plan")  # from its file size Spark sees that it can be broadcast


def mix_sources(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    max_epochs: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """Decide how often a mix of the sources reads each document.

    Returns per input row: ``doc`` (the row itself as a struct, so that its
    column names cannot clash), ``size``, ``source_size``, ``target`` (of its
    source) and ``copies``.  The sizes are words; the targets add up to the
    size of the whole input.

    NULL sources form one source of their own.  NULL and empty texts have size
    0 and add nothing to a mix.  Repeated rows are separate documents that
    share their draw.  A source without words has target 0, and an empty
    table gives an empty result.
    """
    packed = docs.select(
        F.struct("*").alias("doc"),
        F.col(source).alias("source"),
        draw(seed, F.col(key), F.col(source)).alias("draw"),
        word_count(F.col(text)).alias("size"),
    )
    sized = keep(packed.select("source", "draw", "size"), "mix-sizes")
    plan = plan_mix(sized, weights, max_epochs)
    partial = F.coalesce(packed["draw"] <= plan["last_draw"], F.lit(False)).cast("long")
    return packed.join(plan, packed["source"].eqNullSafe(plan["source"]), "left").select(
        "doc", packed["source"], "size", "source_size", "target", (F.col("whole") + partial).alias("copies")
    )
