"""Page classification: which status-200 bodies are usable content.

MO sites answer with a human-verification page, a "URL Not Found" banner or an
unrendered shell; DE answers with a CAPTCHA form.  These tests need the element
tree, so they run in the page-parsing pass, and only for the three profiles
that have such pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from charterbase.functions.arrow import map_pages
from charterbase.functions.html import parse_html
from charterbase.functions.text import WS

CLASSIFIED_PROFILES = ("mo_bulk", "mo_lookup", "de")
PAGE_CLASS = "page_class"  # column of a table whose pages were parsed before


def is_blank(c) -> Column:
    """True when the body is null or holds only white space."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | ~c.rlike("[^" + WS[1:-1] + "]")


def mo_page_class(root, check_rendered: bool) -> str:
    if any(h is not None for h in (z.find("h1") for z in root.find_all(cls="zone-name-title"))):
        return "challenge"
    if root.find(pred=lambda n: any(isinstance(c, str) and c.strip() == "URL Not Found"
                                    for c in n.children)) is not None:
        return "url_not_found"
    if check_rendered and root.find(cls="row") is None:
        return "unrendered"
    return "content"


def de_page_class(root) -> str:
    form = root.find("form")
    if form is not None:
        asks = "captcha" in form.text().lower() or any(
            "captcha" in (i.get("name") or "").lower() for i in form.find_all("input")
        )
        if asks:
            return "challenge"
    return "content"


def page_class_of(profile: str, body) -> str:
    """Class of one status-200 body of a profile."""
    if body is None or not body.strip():
        return "empty" if profile == "de" else "unrendered"
    root = parse_html(body)
    if profile == "de":
        return de_page_class(root)
    return mo_page_class(root, check_rendered=(profile == "mo_bulk"))


def _classify(body_and_profile):
    profile, body = body_and_profile.split("\x00", 1)
    return {"page_class": page_class_of(profile, body)}


CLASS_SCHEMA = StructType([StructField("page_class", StringType())])


def classify_pages(captures: DataFrame) -> DataFrame:
    """Label each status-200 MO and DE page: challenge, url_not_found, unrendered, content.

    One row per distinct capture_id: capture_id, profile, page_class.
    """
    pages = captures.filter(
        F.col("profile").isin(*CLASSIFIED_PROFILES) & (F.col("http_status") == 200)
    )
    if PAGE_CLASS in captures.columns:
        return pages.select("capture_id", "profile", PAGE_CLASS).dropDuplicates(["capture_id"])
    pages = pages.select(
        "capture_id", "profile",
        F.concat(F.col("profile"), F.lit("\x00"), F.coalesce(F.col("body"), F.lit(""))).alias("tagged"),
    )
    out = map_pages(pages, _classify, CLASS_SCHEMA, keep=("capture_id", "profile"), body="tagged")
    return out.select("capture_id", "profile", F.col("page.page_class").alias("page_class")).dropDuplicates(
        ["capture_id"]
    )


def with_usability(captures: DataFrame) -> DataFrame:
    """Attach ``usable``: status 200, a non-blank body and, for MO and DE, a content page.

    Bodies stay in the scan: the result carries only the metadata columns, so the
    shuffles that follow move small rows.  Page classes are joined by capture_id
    for the three classified profiles only.
    """
    meta = captures.select(
        "capture_id", "run_id", "profile", "state", "entity_key", "step", "ref", "attempt",
        "fetched_at", "url", "http_status", "error_kind", "retry_after_s",
        is_blank("body").alias("blank"),
    )
    if PAGE_CLASS in captures.columns:
        meta = captures.select(*meta.columns[:-1], is_blank("body").alias("blank"), PAGE_CLASS)
    else:
        meta = meta.join(classify_pages(captures).select("capture_id", "page_class"), "capture_id", "left")
    usable = (F.col("http_status") == 200) & ~F.col("blank") & (
        F.col("page_class").isNull() | (F.col("page_class") == "content")
    )
    return meta.withColumn("usable", usable).dropDuplicates(["capture_id"])
