"""Sinks: JSON-line outputs, daily outputs, dated snapshots and progress ledgers.

Table writes go through Spark's commit protocol, so a lost executor never leaves a
half-written file behind.  Snapshots are objects of their own, one per entity and
day, so that writing one never touches another.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charterbase.functions.codec import gzip_text
from charterbase.session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_jsonl(records: DataFrame, path: str, keep_nulls: bool = False, partition_by=()) -> None:
    """Append one UTF-8 JSON line per record; non-ASCII is written as is, nothing deduplicated."""
    w = records.write.mode("append").option("ignoreNullFields", str(not keep_nulls).lower()).option("encoding", "UTF-8")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def write_daily_jsonl(records: DataFrame, path: str, state_name: str, run_date: str) -> None:
    """Append to one output per state name and run day (``MM-dd-yyyy``)."""
    day = F.date_format(F.to_date(F.lit(run_date)), "MM-dd-yyyy")
    out = records.withColumn("state_name", F.lit(state_name)).withColumn("day", day)
    out.write.mode("append").partitionBy("state_name", "day").json(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that all its uses come from one computation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(records: DataFrame, root: str, run_date: str) -> int:
    """One gzipped JSON object per record at ``root/snapshots/STATE/DAY/ID.json.gz``; returns their number.

    ``records`` needs ``state``, ``id`` and a ``record`` JSON string.  An object with the same state, day and ID is
    replaced; all others stay as they are.
    """
    path = F.concat(F.lit("snapshots/"), F.col("state"), F.lit(f"/{run_date}/"), F.col("id").cast("string"),
                    F.lit(".json.gz"))
    return write_objects(records.select(path.alias("path"), gzip_text("record").alias("content")), root)


def write_objects(objects: DataFrame, root: str) -> int:
    """Write each row's ``content`` to its ``path`` below ``root``; returns how many objects were written.

    Every object appears under its name only once it is complete.  Paths are unique and their bytes fixed, so a task
    that runs again, also beside its first attempt, leaves the same objects.
    """

    def write(batches):
        import posixpath
        import uuid

        import pyarrow as pa
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", root))
        local = isinstance(store, fs.LocalFileSystem)
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                if ".." in path.split("/"):
                    raise ValueError(f"object path leaves its folder: {path}")
                target = posixpath.join(base, path.lstrip("/"))
                # object stores show a new object only when it is whole; file systems need a rename for that
                draft = f"{target}.{uuid.uuid4().hex}" if local else target
                store.create_dir(posixpath.dirname(target))
                with store.open_output_stream(draft, compression=None) as out:
                    out.write(content or b"")
                if local:
                    store.move(draft, target)
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    written = objects.select("path", "content").mapInArrow(write, "n long").agg(F.sum("n")).first()[0]
    return written or 0


def write_progress(finished: DataFrame, path: str) -> None:
    """Append finished IDs to a Parquet ledger.  Call only after their data is written."""
    finished.write.mode("append").parquet(path)


def read_ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
