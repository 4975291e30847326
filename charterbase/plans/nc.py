"""North Carolina: search result links and profile pages (general, addresses, officials)."""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from charterbase.functions.arrow import map_pages
from charterbase.functions.html import Node, parse_html
from charterbase.functions.readers import Labels, squash
from charterbase.plans.common import dedupe, pages_of
from charterbase.plans.mo import LINK, body_with_site

# General labels, matched by case-insensitive containment, and their columns.
GENERAL_LABELS = [
    ("legal_name", "Legal name"), ("sos_id", "SosId"), ("status", "Status"),
    ("date_formed", "Date Formed"), ("citizenship", "Citizenship"), ("fiscal_month", "Fiscal Month"),
    ("annual_report_due_date", "Annual Report Due Date"),
    ("annual_report_status", "Annual Report Status"), ("registered_agent", "Registered Agent"),
]
# Address labels, matched by case-insensitive equality.
ADDRESS_LABELS = [
    ("mailing_address", "Mailing address"), ("principal_office_address", "Principal office address"),
    ("registered_office_address", "Registered office address"),
    ("registered_mailing_address", "Registered mailing address"),
]
OFFICIAL = StructType([StructField("pos", IntegerType()), StructField("title", StringType()),
                       StructField("name", StringType()), StructField("address", StringType())])
PAGE = StructType(
    [StructField("has_section", StringType())]
    + [StructField(c, StringType()) for c, _ in GENERAL_LABELS + ADDRESS_LABELS]
    # the general status may come from the label 'Annual Report Status'; this one never does
    + [StructField("own_status", StringType()), StructField("officials", ArrayType(OFFICIAL))]
)
SEARCH_PAGE = StructType([StructField("links", ArrayType(LINK))])


def value_beside(label: Node | None, tag: str | None = None, gap: str = "") -> str:
    """The text of the next element of this tag beside a label, or without a tag of whatever comes next."""
    if label is None:
        return ""
    rest = [label.next_element_sibling(tag)] if tag else label.next_siblings()
    value = rest[0] if rest else None
    return squash(gap.join(value.text_nodes()) if isinstance(value, Node) else value)


def official(pos: int, item: Node) -> dict:
    """A list item's title, name (the line with a link) and address (the line without one); the last of each counts."""
    title = item.find("span", cls="boldSpan")
    found = {"name": None, "address": None}
    for line in item.find_all("div", cls="para-small"):
        link = line.find("a")
        found["name" if link else "address"] = squash((link or line).text())
    return {"pos": pos, "title": squash(title.text()) if title else "", **found}


def parse_nc_detail(body):
    entry = parse_html(body).find("section", pred=lambda n: {"usa-section", "usa-section--singleEntry"} <= set(n.classes))
    labels = Labels(entry.find_all("span") if entry else [])
    officials = entry.find("ul") if entry else None
    return {
        "has_section": "yes" if entry else None,
        **{column: value_beside(labels.holding(label), "a" if column == "registered_agent" else None)
           for column, label in GENERAL_LABELS},
        **{column: value_beside(labels.equal_to(label), "div", gap=" ") for column, label in ADDRESS_LABELS},
        "own_status": value_beside(labels.named("Status")),
        "officials": [official(*e) for e in enumerate(officials.find_all("li") if officials else [])],
    }


def parse_nc_search(tagged):
    base, body = tagged.split("\x00", 1)
    root = parse_html(body)
    box = root.find("section", id="resultsSection")
    links = []
    if isinstance(box, Node):
        for a in box.find_all("a"):
            href = a.get("href")
            if "More information" in a.text() and href:
                links.append({"pos": len(links), "href": href, "link": urljoin(base, href)})
    return {"links": links}


def nc_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "nc", "detail")
    parsed = map_pages(pages, parse_nc_detail, PAGE,
                       keep=("capture_id", "run_id", "entity_key", "ref", "fetched_at", "attempt"))
    return dedupe(parsed, ["capture_id"])


def nc_general(captures: DataFrame) -> DataFrame:
    return nc_pages(captures).select("capture_id", *[f"page.{c}" for c, _ in GENERAL_LABELS])


def nc_addresses(captures: DataFrame) -> DataFrame:
    return nc_pages(captures).select("capture_id", *[f"page.{c}" for c, _ in ADDRESS_LABELS])


def nc_officials(captures: DataFrame) -> DataFrame:
    ex = nc_pages(captures).select("capture_id", F.explode("page.officials").alias("o"))
    return ex.select("capture_id", "o.pos", "o.title", "o.name", "o.address")


def nc_search_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "nc", "search").withColumn("tagged", body_with_site())
    return map_pages(pages, parse_nc_search, SEARCH_PAGE,
                     keep=("capture_id", "run_id", "profile", "entity_key", "fetched_at", "attempt"), body="tagged")
