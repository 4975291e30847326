"""A dense 1-based rank over a total order without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, the sorted result is
checkpointed so its partitions are fixed, each partition's row count is taken
(one small row per partition), and a partition's offset plus the row's place
inside it gives the rank.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order`` (a list of columns).

    ``order`` must be a total order (ties broken down to a unique key) for the
    rank to be deterministic.
    """
    from charterbase.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keyed = df.withColumn("_ord", F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]))
    ordered = keyed.orderBy("_ord").withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).orderBy("_pid").collect()
    starts = [0] + list(accumulate(r["n"] for r in counts))[:-1]
    offsets = spark.createDataFrame([(r["_pid"], s) for r, s in zip(counts, starts)], "_pid int, _off long")
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    # one row per partition, built on the driver from counts it already holds
    ranked = ordered.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + within + 1)
    return ranked.drop("_ord", "_pid", "_mid", "_off")
