"""IDs that checkpoint files count as finished although no usable page was captured for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charterbase.sources.progress import read_progress
from charterbase.sources.sinks import stored

FINISHED = ("saved", "no_hit", "empty")
STRETCH = 1 << 16  # IDs that are looked at together


def captured_outcomes(spark: SparkSession, captures: DataFrame, profiles: DataFrame) -> DataFrame:
    """What the CO, OH, MS and MO backfills make of every ID that was captured at all: state, id, outcome."""
    from charterbase.plans import backfills

    runs = {"CO": ("co", backfills.co_backfill), "OH": ("oh", backfills.oh_backfill),
            "MS": ("ms", backfills.ms_outcomes), "MO": ("mo_bulk", backfills.mo_bulk_backfill)}
    found = None
    for state, (profile, run) in runs.items():
        keys = captures.filter((F.col("profile") == profile) & F.col("entity_key").rlike("^(0|[1-9][0-9]*)$"))
        keys = keys.select(F.lit(state).alias("state"), F.col("entity_key").try_cast("long").alias("id"), "entity_key")
        outcomes = run(spark, captures, profiles, 0, 0, candidates=keys.filter("id is not null").distinct())
        outcomes = outcomes.select(F.lit(state).alias("state"), F.col("entity_key").cast("long").alias("id"), "outcome")
        found = outcomes if found is None else found.unionByName(outcomes)
    return found


def gaps(low: Column, high: Column, taken: Column) -> Column:
    """The stretches of [``low``, ``high``] between the IDs of an array, as structs with ``first`` and ``last``."""
    inside = F.array_sort(F.filter(F.coalesce(taken, F.array().cast("array<bigint>")), lambda i: i.between(low, high)))
    begins, ends = F.concat(F.array(low - 1), inside), F.concat(inside, F.array(high + 1))
    between = F.zip_with(begins, ends, lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last")))
    return F.filter(between, lambda g: g["first"] <= g["last"])


def skipped_ids(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Marked IDs whose true outcome isn't final: state, id, outcome ('no_page' for IDs never captured).

    A checkpoint marks a range, or lists its IDs.  Ranges are compared with the finished IDs as intervals, so an ID
    that is truly finished is never written out.
    """
    outcomes = stored(outcomes, "captured-outcomes")
    finished = outcomes.filter(F.col("outcome").isin(*FINISHED))
    marks = read_progress(lines).filter("id is not null")
    last = F.least(F.when(F.col("kind") == "next", F.col("id") - 1).otherwise(F.col("id")), F.col("shard_end"))
    ranges = marks.filter("kind <> 'done'").select("state", F.col("shard_start").alias("low"), last.alias("high")).filter(
        "low <= high").distinct()
    part = F.floor(F.col("id") / STRETCH).alias("part")
    parts = ranges.withColumn("part", F.explode(F.sequence(F.floor(F.col("low") / STRETCH), F.floor(F.col("high") / STRETCH))))
    parts = parts.select("state", "part", F.greatest("low", F.col("part") * STRETCH).alias("low"),
                         F.least("high", F.col("part") * STRETCH + STRETCH - 1).alias("high"))
    known = finished.groupBy("state", part).agg(F.collect_set("id").alias("taken"))
    open_parts = parts.join(known, ["state", "part"], "left").select(
        "state", F.inline(gaps(F.col("low"), F.col("high"), F.col("taken"))))
    open_ids = open_parts.select("state", F.explode(F.sequence("first", "last")).alias("id"))
    listed = marks.filter("kind = 'done' and id between shard_start and shard_end").select("state", "id")
    skipped = open_ids.union(listed.join(finished, ["state", "id"], "left_anti")).distinct()
    return skipped.join(outcomes, ["state", "id"], "left").select(
        "state", "id", F.coalesce("outcome", F.lit("no_page")).alias("outcome"))
