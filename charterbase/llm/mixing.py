"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words.  A document's expected number of copies is target / source size; summed up
in order of size within the source, plus one random offset per source, a document is taken once for every integer
that its part of the sum crosses.  Long and short documents are then taken in proportion, so the words taken stay
within about one document's size of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charterbase.llm.common import stored, word_count
from charterbase.operators.joins import bounded_broadcast

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
ROWS_PER_PARTITION = 40_000  # about 128 MB of texts; what is written stays in files that later steps can share out
MOST_RUNS = 100_000  # rows of 50 bytes


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size`` with each source's ``target`` (one row per source).

    ``share`` times all sizes is shared by weight; no target exceeds ``most`` times its source's size, and what a
    source can't take goes to the others by weight.  Weights repeat over the sources in code point order, null last.
    In order of size per weight the sources that reach their ceiling come first, so one running sum finds the level
    at which the rest share.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    ceiling = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
              - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0))) / F.sum("weight").over(after))
    # the first source below its ceiling sets the level for all that follow
    full = ranked.select("source", "source_size", "weight", ceiling.alias("ceiling"), level.alias("level"),
                         (ceiling / F.col("weight") <= level).alias("full"))
    common = F.first(F.when(~F.col("full"), F.col("level")), True).over(
        Window.orderBy("full", F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return full.select("source", "source_size", F.when(F.col("full"), F.col("ceiling")).otherwise(
        F.least(F.col("ceiling"), common * F.col("weight"))).alias("target"))


def sampled(docs: DataFrame, size: Column | None = None, weights: tuple = WEIGHTS, share: float = SHARE,
            most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """``row, size, source_size, target, copies``: how often the mix takes each document (0 to ``most`` times).

    docs: ``doc_id, source, text`` and any other columns; each comes back as the struct ``row``.  ``size`` replaces the
    number of words of ``text``, which may then be absent.  Documents without words, null or empty texts among them,
    count nothing and may be taken like others.  Documents without a source form a source of their own.  Repeated rows
    are documents of their own.  The same rows give the same mix however they are partitioned.  An empty table gives
    no rows.
    """
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        (word_count(F.col("text")) if size is None else size).alias("size"))
    source, doc_id = F.col("row.source"), F.col("row.doc_id")
    order = [source.asc_nulls_last(), F.col("size"), F.xxhash64(doc_id, F.lit(seed)), doc_id]
    partitions = max(1, -(-docs.count() // ROWS_PER_PARTITION))
    # sorted partitions, written once: a row's place is its number in the partition plus what lies before
    placed = stored(given.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "mixed", "zstd")
    part = F.shiftright("place", 33)
    runs = placed.groupBy(source.alias("source"), part.alias("part")).agg(
        F.min("place").alias("begin"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    so_far = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(runs.withColumn("before", F.coalesce(F.sum("n").over(so_far), F.lit(0))), "runs")
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    runs = runs.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
    position = F.col("before") + F.col("place") - F.col("begin")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    copies = F.floor(offset + rate * (position + 1)) - F.floor(offset + rate * position)
    # at most a row per partition and source, so broadcast where that is few: the documents then stay where they are
    return placed.join(bounded_broadcast(runs, MOST_RUNS), source.eqNullSafe(F.col("source")) & (part == F.col("part"))).select(
        "row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: each document as often as its copies say, with the columns of ``docs``."""
    found = sampled(docs, **settings).filter("copies > 0")
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
