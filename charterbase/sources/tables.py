"""Scans of the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charterbase.schemas import PROFILES, TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    from charterbase.session import ship_package

    ship_package(spark)
    path = os.path.join(root, f"{name}.parquet")
    # a table stored partitioned reads its partition columns last; keep the declared order
    return spark.read.schema(TABLES[name]).parquet(path).select(*TABLES[name].fieldNames())


def read_captures(spark: SparkSession, root: str, dedupe: bool = False, log: str = "captures") -> DataFrame:
    """Scan the attempt log of fetched pages, or a later one with the same columns.

    Copies of one log row share their ``capture_id`` and are identical.  Most jobs
    keep them in the scan and drop them after extraction, where rows are small,
    so page bodies never cross a shuffle; ``dedupe=True`` returns one row per
    capture_id for jobs that need the bodies themselves.
    """
    df = read_table(spark, root, log)
    if dedupe:
        df = distinct_captures(df)
    return df


def signature(spark: SparkSession, path: str):
    """(bytes, files, modification time) of a stored table, which tells when its content has changed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def distinct_captures(df: DataFrame) -> DataFrame:
    """One row per capture_id, unknown profiles rejected; columns and bodies unchanged."""
    return df.filter(F.col("profile").isin(*PROFILES)).dropDuplicates(["capture_id"])


def read_captures_table(spark: SparkSession, root: str) -> DataFrame:
    """The captures table, typed by the declared schema and one row per log row."""
    return read_captures(spark, root, dedupe=True)


def read_captures_json(spark: SparkSession, path: str) -> DataFrame:
    """Scan captures stored as JSON lines with the same declared schema."""
    return distinct_captures(spark.read.schema(TABLES["captures"]).json(path))


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan saved page files (one page per file) as ``(path, body)`` rows."""
    return (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .text(path)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    )
