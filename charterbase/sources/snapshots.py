"""Daily snapshots: gzipped one-record JSON objects keyed by state, date and ID.

``snapshot_versions`` reads them back as a table of versions; ``snapshot_changes``
reports status changes between an entity's consecutive versions.  Both windows
are per entity, so they partition by (state, id) and never gather a state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charterbase.functions.codec import gunzip_text, gzip_text, json_object

PATH_PATTERN = r"^(?:.*/)?snapshots/([A-Za-z]{2})/(\d{4}-\d{2}-\d{2})/(\d+)\.json\.gz$"

# Where each state's record keeps its name and status.
NAME_STATUS_PATHS = {
    "NY": ("$.entity_information.entityName", "$.entity_information.status"),
    "OH": ("$.business_name", "$.status"),
    "PA": ('$["Business Entity Details"].Name', '$["Business Entity Details"].Status'),
}


def _field(v, state, which: int):
    expr = None
    for st, paths in NAME_STATUS_PATHS.items():
        value = F.try_variant_get(v, paths[which], "string")
        expr = F.when(state == st, value) if expr is None else expr.when(state == st, value)
    return expr


def read_entity_objects(spark, root: str) -> DataFrame:
    """Stored snapshot objects under ``root`` as (path, content), the gzipped bytes untouched.

    Each object is one small file, so the binary file source reads it whole; the
    path keeps its ``snapshots/STATE/YYYY-MM-DD/ID.json.gz`` tail for
    ``snapshot_versions``.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.json.gz")
            .option("recursiveFileLookup", "true").load(root).select("path", "content"))


def snapshot_versions(objects: DataFrame) -> DataFrame:
    """One row per parsed object: state, snapshot_date, id, name, status, version.

    Objects whose bytes do not gunzip or whose text is not a JSON object are
    dropped.  ``version`` is the 1-based rank by snapshot_date within (state, id).
    """
    parts = objects.select(
        F.upper(F.regexp_extract("path", PATH_PATTERN, 1)).alias("state"),
        F.regexp_extract("path", PATH_PATTERN, 2).alias("day"),
        F.regexp_extract("path", PATH_PATTERN, 3).alias("id_text"),
        "content",
    ).filter(F.col("state") != "")
    parsed = parts.select(
        "state",
        F.to_date("day").alias("snapshot_date"),
        F.col("id_text").cast("long").alias("id"),
        json_object(gunzip_text("content")).alias("v"),
    ).filter(F.col("v").isNotNull())
    rows = parsed.select("state", "snapshot_date", "id",
                         _field(F.col("v"), F.col("state"), 0).alias("name"),
                         _field(F.col("v"), F.col("state"), 1).alias("status"))
    w = Window.partitionBy("state", "id").orderBy("snapshot_date")
    return rows.withColumn("version", F.row_number().over(w).cast("int"))


def object_keys(objects: DataFrame) -> DataFrame:
    """``objects`` with state, snapshot_date and id from their paths; null for other kinds of path."""
    part = [F.regexp_extract("path", PATH_PATTERN, i) for i in (1, 2, 3)]
    known = part[0] != ""
    return objects.select("*", F.when(known, F.upper(part[0])).alias("state"),
                          F.when(known, part[1].try_cast("date")).alias("snapshot_date"),
                          F.when(known, part[2].try_cast("long")).alias("id"))


def merge_snapshots(objects: DataFrame, records: DataFrame) -> DataFrame:
    """The archive after ``records`` went in: path, content, state, snapshot_date, id, origin, capture_id.

    ``records`` has at most one row for a state, day and ID.  It replaces the object with the same key or is added;
    the bytes of all other objects stay, damaged ones and those with another kind of path included.
    """
    new = records.select("state", "snapshot_date", "id", "capture_id", "record")
    merged = object_keys(objects).join(new, ["state", "snapshot_date", "id"], "full")
    taken = F.col("capture_id").isNotNull()
    path = F.concat(F.lit("snapshots/"), F.col("state"), F.lit("/"), F.col("snapshot_date").cast("string"), F.lit("/"),
                    F.col("id").cast("string"), F.lit(".json.gz"))
    return merged.select(
        F.coalesce("path", path).alias("path"), F.when(taken, gzip_text("record")).otherwise(F.col("content")).alias("content"),
        "state", "snapshot_date", "id",
        F.when(~taken, "kept").when(F.col("path").isNull(), "added").otherwise("replaced").alias("origin"), "capture_id")


def snapshot_changes(versions: DataFrame) -> DataFrame:
    """Status changes between consecutive parsed versions of each entity."""
    w = Window.partitionBy("state", "id").orderBy("snapshot_date")
    prev = versions.select(
        "state", "id", "snapshot_date", "status",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("status").over(w).alias("from_status"),
    )
    changed = prev.filter(F.col("previous_date").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("status")))
    return changed.select("state", "id", "snapshot_date", "previous_date", "from_status",
                          F.col("status").alias("to_status"))
