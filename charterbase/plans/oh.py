"""Ohio: JSON detail responses whose ``data`` array holds panels, read in Catalyst.

Panels 2 (the filing listing) and 4 (the entity panel) are cut out with
``get_json_object`` before ``from_json``; decoding the whole array would turn
into null when an unread panel is not an object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.plans.common import dedupe, pages_of
from charterbase.plans.mo import site_base

ENTITY_FIELDS = [
    ("business_name", "business_name"), ("entity", "charter_num"), ("filing_type", "business_type"),
    ("original_filing_date", "effect_date"), ("status", "status"), ("expiry_date", "expiry_date"),
]
LISTING_SCHEMA = "array<struct<tran_code_desc: string, effect_date: string, processing_id: string>>"

# Path of a business record on the registry's site, below the site base.
OH_RECORD_PATH = "businessDetails/"


def oh_url(key_col, url_col="url") -> F.Column:
    """The registry's address of a business record, built from its key."""
    key = F.col(key_col) if isinstance(key_col, str) else key_col
    return F.concat(site_base(url_col), F.lit(OH_RECORD_PATH), key)


def oh_parsed(captures: DataFrame) -> DataFrame:
    """OH detail captures with their panels; ``valid`` marks five panels and a business name."""
    pages = pages_of(captures, "oh", "detail", non_blank=False).filter(F.try_parse_json("body").isNotNull())
    panel = F.get_json_object("body", "$.data[4].firstpanel[0]")
    cols = [
        F.translate(F.get_json_object(panel, f"$.{src}"), "\r", "").alias(name) for name, src in ENTITY_FIELDS
    ]
    df = pages.select(
        "capture_id", "run_id", "entity_key", "fetched_at", "attempt", "url",
        F.json_array_length(F.get_json_object("body", "$.data")).alias("n_panels"),
        F.get_json_object("body", "$.data[2].listing").alias("listing"),
        *cols,
    )
    valid = F.coalesce(F.col("n_panels") >= 5, F.lit(False)) & F.coalesce(F.col("business_name") != "", F.lit(False))
    return df.withColumn("valid", valid)


def oh_entity(captures: DataFrame) -> DataFrame:
    p = oh_parsed(captures).filter("valid")
    out = p.select("capture_id", *[n for n, _ in ENTITY_FIELDS], oh_url("entity_key").alias("url"))
    return dedupe(out, ["capture_id"])


def oh_filings(captures: DataFrame) -> DataFrame:
    p = oh_parsed(captures).filter("valid")
    ex = p.select("capture_id", F.posexplode(F.from_json("listing", LISTING_SCHEMA)).alias("pos", "f"))
    out = ex.select(
        "capture_id", F.col("pos").cast("int").alias("pos"),
        F.col("f.tran_code_desc").alias("filing_type"), F.col("f.effect_date").alias("date_of_filing"),
        F.col("f.processing_id").alias("document_id"),
    )
    return dedupe(out, ["capture_id", "pos"])
