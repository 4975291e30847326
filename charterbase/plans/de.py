"""Delaware: search result tables with postback handles, and detail pages read by span id."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from charterbase.functions.arrow import map_pages
from charterbase.functions.html import parse_html, row_cells
from charterbase.operators.pages import de_page_class
from charterbase.plans.common import dedupe, pages_of

# Output column -> id of the span holding it on the detail page.
SPAN_IDS = [
    ("file_number", "ctl00_ContentPlaceHolder1_lblFileNumber"),
    ("entity_name", "ctl00_ContentPlaceHolder1_lblEntityName"),
    ("incorporation_date", "ctl00_ContentPlaceHolder1_lblIncDate"),
    ("entity_kind", "ctl00_ContentPlaceHolder1_lblEntityKind"),
    ("entity_type", "ctl00_ContentPlaceHolder1_lblEntityType"),
    ("residency", "ctl00_ContentPlaceHolder1_lblResidency"),
    ("state", "ctl00_ContentPlaceHolder1_lblState"),
    ("agent_name", "ctl00_ContentPlaceHolder1_lblAgentName"),
    ("agent_address", "ctl00_ContentPlaceHolder1_lblAgentAddress1"),
    ("agent_city", "ctl00_ContentPlaceHolder1_lblAgentCity"),
    ("agent_county", "ctl00_ContentPlaceHolder1_lblAgentCounty"),
    ("agent_state", "ctl00_ContentPlaceHolder1_lblAgentState"),
    ("agent_postal_code", "ctl00_ContentPlaceHolder1_lblAgentPostalCode"),
    ("agent_phone", "ctl00_ContentPlaceHolder1_lblAgentPhone"),
]
DETAIL_COLUMNS = [c for c, _ in SPAN_IDS]

DETAIL_PAGE = StructType(
    [StructField("page_class", StringType())] + [StructField(c, StringType()) for c in DETAIL_COLUMNS]
)
HIT = StructType([
    StructField("pos", IntegerType()), StructField("file_number", StringType()),
    StructField("entity_name", StringType()), StructField("ref", StringType()),
])
SEARCH_PAGE = StructType([StructField("page_class", StringType()), StructField("hits", ArrayType(HIT))])

POSTBACK = re.compile(r"__doPostBack\(\s*'([^']*)'")


def parse_de_detail(body):
    root = parse_html(body)
    out = {"page_class": de_page_class(root)}
    spans = {}
    for s in root.find_all("span"):
        i = s.get("id")
        if i and i not in spans:
            spans[i] = s
    for col, sid in SPAN_IDS:
        s = spans.get(sid)
        out[col] = s.trimmed() if s is not None else ""
    return out


def parse_de_search(body):
    root = parse_html(body)
    out = {"page_class": de_page_class(root), "hits": []}
    table = root.find("table", id="tblResults")
    if table is None:
        return out
    rows = table.find_all("tr")
    for pos, tr in enumerate(rows[1:]):
        cells = row_cells(tr, ("td",))
        link = tr.find("a")
        ref = None
        if link is not None:
            m = POSTBACK.search(link.get("href") or "")
            ref = m.group(1) if m else None
        out["hits"].append({
            "pos": pos,
            "file_number": cells[0].trimmed() if len(cells) > 0 else None,
            "entity_name": cells[1].trimmed() if len(cells) > 1 else None,
            "ref": ref,
        })
    return out


def de_detail_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "de", "detail")
    return map_pages(pages, parse_de_detail, DETAIL_PAGE,
                     keep=("capture_id", "run_id", "entity_key", "ref", "fetched_at", "attempt"))


def de_search_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "de", "search")
    return map_pages(pages, parse_de_search, SEARCH_PAGE,
                     keep=("capture_id", "run_id", "entity_key", "fetched_at", "attempt"))


def de_details(captures: DataFrame) -> DataFrame:
    """Fourteen entity and agent fields by span id; one row per distinct content page."""
    p = de_detail_pages(captures).filter(F.col("page.page_class") == "content")
    out = p.select("capture_id", "ref", *[F.col(f"page.{c}").alias(c) for c in DETAIL_COLUMNS])
    return dedupe(out, ["capture_id"])


def de_search_hits(captures: DataFrame) -> DataFrame:
    """Rows of the results table after the header, with their postback handles."""
    p = de_search_pages(captures).filter(F.col("page.page_class") == "content")
    ex = p.select("capture_id", "entity_key", F.explode("page.hits").alias("h"))
    out = ex.select("capture_id", "entity_key", "h.pos", "h.file_number", "h.entity_name", "h.ref")
    return dedupe(out, ["capture_id", "pos"])
