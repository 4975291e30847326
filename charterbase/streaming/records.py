"""Finished records kept current while captured pages arrive.

Each micro-batch parses its pages once and adds them to the table of pages.  Every entity that the batch touches is then
decided anew from all its pages, so late, repeated and reordered pages give the same records as a single batch would.
All writes go to the batch's own partition, which a replayed batch overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.operators.page_values import detail_log, telling_pages
from charterbase.operators.pages import is_blank
from charterbase.plans.page_pass import parse_pages
from charterbase.plans.records import assemble_records
from charterbase.sources.sinks import stored

ENTITY = ["profile", "entity_key"]
BUCKETS = 16  # folders of entities in each batch's pages
# registries whose record needs a second page of the same run
SECOND_PAGE = {"co": "history", "md": "property"}


def current_pages(pages: DataFrame) -> DataFrame:
    """The detail page that counts for each entity: profile, entity_key, run_id, capture_id, fetched_at.

    Within a run it is the earliest page from which any value can be read; the run whose page is latest counts.
    ``pages`` is a log of parsed pages.
    """
    run = ["run_id", *ENTITY]
    details = detail_log(pages, *run, "fetched_at").join(telling_pages(pages), "capture_id", "left_semi")
    runs = details.groupBy(*run).agg(F.min(F.struct("fetched_at", "capture_id")).alias("page"))
    second = pages.filter((F.col("http_status") == 200) & ~is_blank("body")
                          & F.concat_ws("/", "profile", "step").isin([f"{p}/{s}" for p, s in SECOND_PAGE.items()]))
    runs = runs.join(second.select(*run, F.lit(True).alias("complete")).distinct(), run, "left").filter(
        ~F.col("profile").isin(*SECOND_PAGE) | F.col("complete"))
    latest = runs.groupBy(*ENTITY).agg(F.max(F.struct("page.fetched_at", "page.capture_id", "run_id")).alias("page"))
    return latest.select(*ENTITY, "page.run_id", "page.capture_id", "page.fetched_at")


def current_records(pages: DataFrame) -> DataFrame:
    """``current_pages`` with the JSON record of each entity.

    The choice is written once, since the pages of every registry are then read with it.
    """
    current = stored(current_pages(pages), "current-pages")
    wanted = current.select("run_id", *ENTITY, F.col("capture_id").alias("chosen"))
    own = pages.join(wanted, ["run_id", *ENTITY]).filter("step <> 'detail' or capture_id = chosen").drop("chosen")
    return current.join(assemble_records(stored(own, "chosen-pages")), ["run_id", *ENTITY])


def pages_without_values(pages: DataFrame) -> DataFrame:
    """Detail pages with status 200 from which nothing can be read, with the reason: capture_id, profile, entity_key, reason."""
    rest = detail_log(pages, *ENTITY, "body", "parse_failure", "page_class").join(telling_pages(pages), "capture_id", "left_anti")
    reason = (F.when(is_blank("body"), "blank").when(F.col("parse_failure").isNotNull(), F.col("parse_failure"))
              .when(F.col("page_class") != "content", F.col("page_class")).otherwise("no_value"))
    return rest.select("capture_id", *ENTITY, reason.alias("reason"))


def start_record_stream(captures: DataFrame, base: str, checkpoint: str, trigger: dict | None = None):
    """Keep the tables ``records``, ``pages`` and ``rejected`` below ``base`` current with the stream ``captures``.

    Read ``records`` with ``latest_per_key`` by profile and entity_key.  Pages are stored in buckets of entities, and a
    batch reads only those that it touches.
    """
    bucket = F.pmod(F.xxhash64(*ENTITY), F.lit(BUCKETS)).cast("int")
    spark = captures.sparkSession  # a batch's own session doesn't adapt plans to the data

    def write(df: DataFrame, name: str, batch_id: int, *within: str) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *within).parquet(f"{base}/{name}"))

    def take(batch: DataFrame, batch_id: int) -> None:
        write(parse_pages(batch).withColumn("bucket", bucket).repartition("bucket"), "pages", batch_id, "bucket")
        pages = spark.read.parquet(f"{base}/pages").filter(F.col("batch_id") <= batch_id)
        new = pages.filter(F.col("batch_id") == batch_id)
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        own = pages.filter(F.col("bucket").isin(touched)).join(new.select(*ENTITY).distinct(), ENTITY, "left_semi")
        own = stored(own, "touched-pages")  # read once per registry, each time only its own columns
        write(current_records(own), "records", batch_id)
        write(pages_without_values(own.filter(F.col("batch_id") == batch_id)), "rejected", batch_id)

    return (captures.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
