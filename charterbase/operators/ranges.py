"""Key spaces: candidate ID ranges, contiguous shards and what is still to do.

Ranges are generated with ``spark.range`` (distributed, no driver-side lists).
Shard membership is integer arithmetic on the ID, never a global window, so it
scales to ranges of billions of IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charterbase.functions.text import trim_ws

# Key formats: MD keys are 'D' and nine digits; WY filing keys are year, hyphen,
# nine digits; other registries write the plain decimal number.
MD_KEY = "D%09d"
WY_KEY = "%d-%09d"


def key_text(state: str, id_col: Column) -> Column:
    if state.upper() == "MD":
        return F.format_string(MD_KEY, id_col)
    return id_col.cast("string")


def key_number(key: Column) -> Column:
    """The numeric part of an entity key (MD 'D...' and WY 'YYYY-...' included)."""
    digits = F.regexp_extract(key, "([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def backfill_profile(profiles: DataFrame, state: str):
    """(profile, id_start, id_end, end_inclusive) of a state's backfill, as one row."""
    row = (
        profiles.filter((F.upper("state") == state.upper()) & (F.col("family") == "backfill"))
        .select("profile", "id_start", "id_end", "end_inclusive")
        .first()
    )
    if row is None:
        raise ValueError(f"no backfill profile for state {state!r}")
    return row


def id_range(spark: SparkSession, profiles: DataFrame, state: str, start: int, end: int,
             inclusive: bool | None = None) -> DataFrame:
    """Candidate IDs of a state's backfill range; the end is included where the state says so.

    ``inclusive`` may pass the state's end rule when the caller already read it.
    """
    if inclusive is None:
        inclusive = bool(backfill_profile(profiles, state)["end_inclusive"])
    stop = end + 1 if inclusive else end
    ids = spark.range(start, max(stop, start))
    return ids.select(F.lit(state.upper()).alias("state"), F.col("id"), key_text(state, F.col("id")).alias("entity_key"))


def filing_id_range(spark: SparkSession, year: int, start: int, end: int) -> DataFrame:
    """WY filing keys of one year: year, hyphen, number padded to nine digits (end included)."""
    ids = spark.range(start, max(end + 1, start))
    return ids.select(F.col("id"), F.format_string(WY_KEY, F.lit(year), F.col("id")).alias("entity_key"))


def shard_columns(id_col: Column, start: int, total: int, n: int):
    """(shard, shard_start, shard_end) of an ID in ``n`` contiguous shards of a range.

    The first ``total mod n`` shards hold one ID more than the others.
    """
    q, r = divmod(total, n)
    off = id_col - F.lit(start)
    big = r * (q + 1)
    if q == 0:
        shard = off
    else:
        shard = F.when(off < big, F.floor(off / (q + 1))).otherwise(F.lit(r) + F.floor((off - big) / q))
    shard = shard.cast("int")
    size = F.when(shard < r, q + 1).otherwise(q)
    first = F.when(shard < r, shard * (q + 1)).otherwise(F.lit(big) + (shard - r) * q) + F.lit(start)
    return shard, first.cast("long"), (first + size - 1).cast("long")


def shard_table(spark: SparkSession, start: int, last: int, n: int) -> DataFrame:
    """One row per non-empty shard of the inclusive range [start, last]."""
    total = max(last - start + 1, 0)
    q, r = divmod(total, n)
    shards = spark.range(0, min(n, total)).select(F.col("id").cast("int").alias("shard"))
    size = F.when(F.col("shard") < r, q + 1).otherwise(q).cast("long")
    first = F.when(F.col("shard") < r, F.col("shard") * (q + 1)).otherwise(r * (q + 1) + (F.col("shard") - r) * q)
    first = (first + start).cast("long")
    return shards.select("shard", first.alias("shard_start"), (first + size - 1).alias("shard_end"), size.alias("size"))


def bucket_id_range(spark: SparkSession, profiles: DataFrame, state: str, n: int = 100,
                    start: int | None = None, end: int | None = None) -> DataFrame:
    """Split a state's backfill range into ``n`` contiguous shards."""
    p = backfill_profile(profiles, state)
    start = p["id_start"] if start is None else start
    end = p["id_end"] if end is None else end
    last = end if p["end_inclusive"] else end - 1
    return shard_table(spark, start, last, n).select(F.lit(state.upper()).alias("state"), "*")


def bucket_all_ranges(spark: SparkSession, profiles: DataFrame, n: int = 100) -> DataFrame:
    """Shards of every backfill state's whole registry range."""
    states = [r["state"] for r in profiles.filter(F.col("family") == "backfill").select("state").distinct().collect()]
    out = None
    for s in sorted(states):
        df = bucket_id_range(spark, profiles, s, n)
        out = df if out is None else out.unionByName(df)
    return out


def digits_or_null(c: Column) -> Column:
    """A trimmed all-digit value as a long, else null."""
    t = trim_ws(c)
    return F.when(t.rlike("^[0-9]+$"), t.cast("decimal(38,0)").cast("long"))


def expand_ranges(df: DataFrame, lo: str, hi: str, out: str = "id", chunk: int = 1 << 20) -> DataFrame:
    """One row per integer in [lo, hi] of every input row, generated in bounded chunks.

    A range is first cut into chunks of at most ``chunk`` IDs, the chunks are
    spread over tasks, and only then expanded, so no task builds one huge array.
    There is a task for each chunk: chunks are tiny until they are expanded, so
    Spark would put them all into one if it chose the number by their size.
    """
    starts = df.filter(F.col(lo) <= F.col(hi))
    starts = starts.withColumn("_c", F.explode(F.sequence(F.col(lo), F.col(hi), F.lit(chunk).cast("long"))))
    starts = starts.repartition(max(1, starts.count()))
    ends = F.least(F.col("_c") + F.lit(chunk - 1), F.col(hi))
    return starts.withColumn(out, F.explode(F.sequence(F.col("_c"), ends))).drop("_c")
