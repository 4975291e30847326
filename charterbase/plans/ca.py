"""California: JSON search hits and XML detail drawers, both read in Catalyst.

A browser's page source may wrap the XML in HTML, so the ``DRAWER`` element is
cut out before ``from_xml``; a body without a complete drawer gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charterbase.functions.text import squash, trim_ws
from charterbase.plans.common import dedupe, pages_of

DRAWER_SCHEMA = "DRAWER_DETAIL_LIST struct<DRAWER_DETAIL: array<struct<LABEL: string, VALUE: string>>>"
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def ca_drawers(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "ca", "detail")
    drawer = F.regexp_extract("body", "(?s)(<DRAWER>.*</DRAWER>)", 1)
    parsed = pages.select(
        "capture_id", "entity_key", "ref",
        F.when(drawer != "", F.from_xml(drawer, DRAWER_SCHEMA, XML_OPTIONS)).alias("x"),
    )
    return parsed.select(
        "capture_id", "entity_key", "ref", F.col("x.DRAWER_DETAIL_LIST.DRAWER_DETAIL").alias("details")
    ).filter(F.col("details").isNotNull())


def clean_detail(label: Column, value: Column) -> tuple[Column, Column]:
    """A drawer's label and value as they are read; addresses and agents keep their line breaks."""
    label = trim_ws(F.coalesce(label, F.lit("")))
    raw = F.coalesce(value, F.lit(""))
    return label, F.when(label.contains("Address") | label.contains("Agent"), trim_ws(raw)).otherwise(squash(raw))


def ca_details(captures: DataFrame) -> DataFrame:
    """One row per DRAWER_DETAIL in document order: label and value."""
    d = ca_drawers(captures)
    ex = d.select("capture_id", F.posexplode("details").alias("pos", "d"))
    label, value = clean_detail(F.col("d.LABEL"), F.col("d.VALUE"))
    out = ex.select("capture_id", F.col("pos").cast("int").alias("pos"), label.alias("label"), value.alias("value"))
    return dedupe(out, ["capture_id", "pos"])
