"""Backfill output shards: JSON-line files of records, one per ID range.

``union_shards`` reads every record line under a common schema, sections that
a record lacks becoming null or empty; ``merge_shards`` orders the valid lines of
the ``data_ids_*`` files by BusinessId into one ranked dataset, the merged file
the MS backfill publishes.  Invalid lines (empty, truncated, ``null``, arrays) are
skipped, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charterbase.functions.codec import json_object
from charterbase.operators.ranking import global_rank

NAME_HISTORY = "array<struct<Name:string,NameType:string>>"
OFFICERS = "array<struct<Name:string,Title:string>>"


def _records(lines: DataFrame, folder: str = "ms") -> DataFrame:
    under = lines.filter(F.col("file_name").startswith(folder + "/"))
    return under.select("file_name", "line_no", "line", json_object("line").alias("v")).filter(
        F.col("v").isNotNull())


def union_shards(lines: DataFrame, folder: str = "ms") -> DataFrame:
    """One row per record line, duplicates kept, with a common schema."""
    rec = _records(lines, folder)
    v = F.col("v")
    names = F.try_variant_get(v, "$.NameHistory", NAME_HISTORY)
    officers = F.try_variant_get(v, "$.OfficersDirectors", OFFICERS)
    return rec.select(
        "file_name", "line_no",
        F.try_variant_get(v, "$.BusinessId", "bigint").alias("business_id"),
        F.transform(F.coalesce(names, F.array().cast(NAME_HISTORY)),
                    lambda x: F.struct(x["Name"].alias("name"), x["NameType"].alias("name_type"))).alias("name_history"),
        F.transform(officers, lambda x: F.struct(x["Name"].alias("name"), x["Title"].alias("title"))).alias("officers"),
        F.try_variant_get(v, "$.RegisteredAgent", "string").alias("registered_agent"),
    )


def shard_start_of(file_col) -> DataFrame:
    """The third underscore-separated token of the file's base name as a number, else 0."""
    base = F.element_at(F.split(file_col, "/"), -1)
    token = F.get(F.split(base, "_"), 2)
    return F.coalesce(token.try_cast("long"), F.lit(0).cast("long"))


def merge_shards(lines: DataFrame, folder: str = "ms") -> DataFrame:
    """Valid lines of ``data_ids_*.jsonl`` files, ranked in BusinessId order.

    Order: business_id (missing as 0), shard_start, line text, file_name,
    line_no.  The rank is computed without a single-partition window (see
    ``global_rank``).  Columns: file_name, line_no, shard_start, business_id,
    filing_id, n_officers, rank, line.
    """
    base = F.element_at(F.split("file_name", "/"), -1)
    rec = _records(lines.filter(base.startswith("data_ids_") & base.endswith(".jsonl")), folder)
    v = F.col("v")
    officers = F.try_variant_get(v, "$.OfficersDirectors", "array<variant>")
    rows = rec.select(
        "file_name", "line_no", shard_start_of(F.col("file_name")).alias("shard_start"),
        F.try_variant_get(v, "$.BusinessId", "bigint").alias("business_id"),
        F.try_variant_get(v, "$.FilingId", "string").alias("filing_id"),
        F.when(officers.isNotNull(), F.size(officers)).cast("int").alias("n_officers"),
        "line",
    )
    order = [F.coalesce(F.col("business_id"), F.lit(0)), F.col("shard_start"), F.col("line"),
             F.col("file_name"), F.col("line_no")]
    return global_rank(rows, order, "rank")


def compact_sorted(ranked: DataFrame, path: str) -> None:
    """Write the merged lines as one JSON-lines dataset in rank order; inputs are never touched.

    The sort is a range-partitioned ``orderBy``: part files follow each other in
    rank order and no task holds more than its range.
    """
    ranked.orderBy("rank").select(F.col("line").alias("value")).write.mode("overwrite").text(path)


def read_jsonl_shards(spark, folder: str, pattern: str = "data_ids*.jsonl", block_rows: int = 1 << 20) -> DataFrame:
    """Lines of JSON-lines shard files under ``folder`` as (file_name, line_no, line).

    ``file_name`` is the file's parent folder and base name (``ms/data_ids_A_B.jsonl``),
    the layout ``merge_shards`` and ``union_shards`` read.  Files are read as
    splittable text, so a large file is spread over many tasks.  Line numbers come
    from the split each line was read in: a small table of per-split line counts
    (one row per split) gives each split's first line number, and a line's place
    inside its split gives the rest.  ``block_rows`` bounds that table for the
    broadcast; beyond it the join shuffles.
    """
    from charterbase.operators.joins import bounded_broadcast

    raw = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(folder)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("mid")))
    # a split's lines keep their file order inside the task that reads them
    blocks = raw.groupBy("path", "block").agg(F.min("mid").alias("first_mid"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("first_line", F.coalesce(before, F.lit(0)) + 1).drop("n")
    numbered = raw.join(bounded_broadcast(blocks, block_rows), ["path", "block"])
    parts = F.split("path", "/")
    name = F.concat_ws("/", F.element_at(parts, -2), F.element_at(parts, -1))
    return numbered.select(name.alias("file_name"),
                           (F.col("first_line") + F.col("mid") - F.col("first_mid")).cast("int").alias("line_no"),
                           "line")


# ``merge_shards`` (without the line text) stated in SQL over the stored lines.
MERGED_ORDER_SQL = """
WITH f AS (
  SELECT DISTINCT file_name, line_no, line FROM shard_lines
  WHERE starts_with(file_name, 'ms/')
    AND starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'data_ids_')
    AND ends_with(file_name, '.jsonl')
    AND json_valid(line) AND json_type(line) = 'OBJECT'
), r AS (
  SELECT file_name, line_no, line,
         coalesce(TRY_CAST(split_part(regexp_extract(file_name, '([^/]*)$', 1), '_', 3) AS BIGINT), 0) AS shard_start,
         TRY_CAST(json_extract(line, '$.BusinessId') AS BIGINT) AS business_id,
         json_extract_string(line, '$.FilingId') AS filing_id,
         CASE WHEN json_type(line, '$.OfficersDirectors') = 'ARRAY'
              THEN CAST(json_array_length(line, '$.OfficersDirectors') AS INTEGER) END AS n_officers
  FROM f
)
SELECT file_name, line_no, shard_start, business_id, filing_id, n_officers,
       row_number() OVER (ORDER BY coalesce(business_id, 0), shard_start, line, file_name, line_no) AS rank
FROM r
"""
