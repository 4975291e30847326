"""From raw documents to training windows: filter, deduplicate, redact, mix and pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and returns a DataFrame; all but the last
return the columns of ``documents``.  ``run`` applies them one after the other and writes what each returns, so a later
stage starts from files.  A stage deletes what the stages before it stored for themselves, unless its ``docs`` still
reads it, so take a stage's result to files before the next stage starts.

An empty table passes all stages and gives no window.  Further columns of ``documents`` stay until packing, whatever
their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from charterbase.llm import jobs, mixing, private_data, quality, shingle_join
from charterbase.llm.common import discard, recorded, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_LEFT: list[str] = []  # folders that earlier stages stored for themselves


def tidy(stage: Stage) -> Stage:
    """``stage``, deleting first what earlier stages left and ``docs`` doesn't read."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        _LEFT[:] = discard(spark, _LEFT, docs)
        with recorded() as folders:
            found = stage(spark, docs, folder)
        _LEFT.extend(folders)
        return found

    return run_stage


@tidy
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that many documents of their source share."""
    return quality.cleaned(docs)


@tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose word 5-grams overlap by 0.8 or more."""
    return shingle_join.without_near_copies(docs)


@tidy
def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with personal data replaced by its kind."""
    return private_data.redacted(docs)


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed(docs)


@tidy
def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training windows of related documents, one row per piece, with token ids."""
    return jobs.windows(docs)


STAGES = [("quality", keep_good), ("near copies", drop_near_copies), ("personal data", redact), ("mix", mix_sources),
          ("packing", pack_windows)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    left: list[str] = []
    for name, stage in STAGES:
        with recorded() as folders:
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        left = discard(spark, left + folders, docs)
    return docs
