"""Skew-safe many-to-one join.

Lookup requests are heavily skewed: one popular key can hold a large share of
all requests.  A plain sort-merge join on the key sends all of them to one
task.  ``skew_safe_join`` finds the hot keys with one aggregate over the left
side (at most ``rows / threshold`` keys, which Spark broadcasts where that is few), spreads each hot key's left rows over
``buckets`` salt values and replicates only the hot keys' right rows to match.
Cold keys join as usual; AQE's skew-join splitting stays on as a second guard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side tables keyed by state or profile (registry profiles, retry policies): one
# row per state and family, so a few hundred rows at most.
SIDE_TABLE_ROWS = 1_000


def skew_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "left", threshold: int = 100_000,
                   buckets: int = 32, salt_source: str | None = None) -> DataFrame:
    """``left.join(right, keys, how)`` for a right side with one row per key, hot keys salted."""
    keys = list(keys)
    hot = left.groupBy(*keys).count().filter(F.col("count") >= threshold).select(*keys)
    if hot.isEmpty():
        return left.join(right, keys, how)
    hot = hot.withColumn("_hot", F.lit(True))
    # the salt is a hash of the row itself, so a retried task salts every row the same way
    src = F.col(salt_source) if salt_source else F.xxhash64(*[F.col(c) for c in left.columns])
    lhs = left.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(src), F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    rhs = right.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    return lhs.join(rhs, keys + ["_salt"], how).drop("_salt")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    For side tables that are small by nature (one row per state or profile): the
    count proves the bound at run time, and a table that outgrew it simply takes
    the shuffle join path instead of exhausting executor memory.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
