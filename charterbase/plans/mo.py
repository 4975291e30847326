"""Missouri: rendered bulk-backfill pages, and lookup search, detail and address pages.

Every MO parser also classifies the page (challenge, url_not_found, unrendered,
content) in the same pass, so unusable pages are dropped without a second parse.
"""

from __future__ import annotations

from itertools import zip_longest
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

from charterbase.functions.arrow import map_pages
from charterbase.functions.html import Node, parse_html, row_cells, table_rows
from charterbase.functions.readers import squash
from charterbase.operators.pages import mo_page_class
from charterbase.plans.common import dedupe, pages_of

# Bulk pages: the label spans give these fields by position.
BULK_POSITIONS = ["names", "type", "charter_no", "domesticity", "registered_agent", "status",
                  "date_formed", "duration", "report_due"]
BULK_COLUMNS = ["names", "principal_office_address", "type", "charter_no", "domesticity",
                "registered_agent", "status", "date_formed", "duration", "report_due"]
BULK_TABLES = ["filings", "addresses", "contacts"]

# Lookup detail labels (matched by containment, case kept) and their columns.
LOOKUP_LABELS = [
    ("name", "Name"), ("type", "Type"), ("charter_no", "Charter No."), ("domesticity", "Domesticity"),
    ("home_state", "Home State"), ("status", "Status"), ("duration", "Duration"),
    ("date_formed", "Date Formed"), ("renewal_month", "Renewal Month"), ("report_due", "Report Due"),
    ("managed_by", "Managed by"), ("registered_agent", "Registered Agent"),
    ("principal_office_address", "Principal Office Address"),
]
ADDRESS_FIELDS = ["type", "address", "since", "to"]
FULL_DETAILS = "full details"

GRID_ROW = StructType([
    StructField("table_name", StringType()), StructField("pos", IntegerType()),
    StructField("fields", MapType(StringType(), StringType())),
])
BULK_PAGE = StructType(
    [StructField("page_class", StringType()), StructField("n_values", IntegerType())]
    + [StructField(c, StringType()) for c in BULK_COLUMNS]
    + [StructField("tables", ArrayType(GRID_ROW))]
)
LOOKUP_PAGE = StructType(
    [StructField("page_class", StringType())] + [StructField(c, StringType()) for c, _ in LOOKUP_LABELS]
)
ADDRESS = StructType([StructField("pos", IntegerType())] + [StructField(c, StringType()) for c in ADDRESS_FIELDS])
ADDRESS_PAGE = StructType([StructField("page_class", StringType()), StructField("rows", ArrayType(ADDRESS))])
LINK = StructType([StructField("pos", IntegerType()), StructField("href", StringType()),
                   StructField("link", StringType())])
SEARCH_PAGE = StructType([StructField("page_class", StringType()), StructField("links", ArrayType(LINK))])


def grid(table: Node) -> list[dict[str, str]]:
    """Rows with as many data cells as the table has header cells, by header."""
    header = [th.trimmed() for th in table.find_all("th")]
    rows = [[td.trimmed() for td in row_cells(row, ("td",))] for row in table_rows(table)]
    return [dict(zip(header, row)) for row in rows if row and len(row) == len(header)]


def parse_mo_bulk(body):
    """General values by position, and the page's three grids."""
    root = parse_html(body)
    values = [span.trimmed() for span in root.find_all("span", cls="swLabelDetailsBlack")]
    office = root.find("span", cls="swLabelWrap")
    grids = zip(BULK_TABLES, root.find_all("table", cls="rgMasterTable"))
    return {
        "page_class": mo_page_class(root, check_rendered=True),
        "n_values": len(values),
        **dict(zip_longest(BULK_POSITIONS, values[:len(BULK_POSITIONS)], fillvalue="")),
        "principal_office_address": office.trimmed() if office else "",
        "tables": [{"table_name": name, "pos": pos, "fields": fields}
                   for name, table in grids for pos, fields in enumerate(grid(table))],
    }


def value_below(spans: list[Node], label: str) -> str | None:
    """The text of the div after the one that holds the first span with this label."""
    span = next((s for s in spans if label in squash(s.text())), None)
    box = span and span.closest("div")
    value = box and box.next_element_sibling("div")
    return squash(value.text()) if value else None


def parse_mo_lookup_detail(body):
    root = parse_html(body)
    panel = root.find("div", pred=lambda n: (n.get("id") or "").endswith("pvBEGeneral"))
    spans = panel.find_all("span") if panel else []
    return {"page_class": mo_page_class(root, check_rendered=False),
            **{column: value_below(spans, label) for column, label in LOOKUP_LABELS}}


def parse_mo_lookup_addresses(body):
    """The address grid without its header row and first column; short rows keep what they have."""
    root = parse_html(body)
    table = root.find("table", pred=lambda n: "BEAddressGrid" in (n.get("id") or ""))
    rows = [[squash(cell.text()) for cell in row_cells(row, ("td",))[1:]] for row in (table_rows(table)[1:] if table else [])]
    return {"page_class": mo_page_class(root, check_rendered=False),
            "rows": [{"pos": pos, **dict(zip_longest(ADDRESS_FIELDS, row[:len(ADDRESS_FIELDS)]))}
                     for pos, row in enumerate(filter(None, rows))]}


def parse_mo_lookup_search(tagged):
    base, body = tagged.split("\x00", 1)
    root = parse_html(body)
    out = {"page_class": mo_page_class(root, check_rendered=False), "links": []}
    links = []
    for a in root.find_all("a"):
        title = (a.get("title") or "").lower()
        href = a.get("href")
        if FULL_DETAILS in title and href:
            links.append({"pos": len(links), "href": href, "link": urljoin(base, href)})
    out["links"] = links
    return out


def mo_bulk_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "mo_bulk", "detail", non_blank=False)
    return map_pages(pages, parse_mo_bulk, BULK_PAGE,
                     keep=("capture_id", "run_id", "entity_key", "fetched_at", "attempt"))


def mo_bulk_general(captures: DataFrame) -> DataFrame:
    p = mo_bulk_pages(captures).filter(F.col("page.page_class") == "content")
    return dedupe(p.select("capture_id", "entity_key", *[f"page.{c}" for c in BULK_COLUMNS]), ["capture_id"])


def mo_bulk_tables(captures: DataFrame) -> DataFrame:
    p = mo_bulk_pages(captures).filter(F.col("page.page_class") == "content")
    ex = p.select("capture_id", F.explode("page.tables").alias("t"))
    return dedupe(ex.select("capture_id", "t.table_name", "t.pos", "t.fields"), ["capture_id", "table_name", "pos"])


def mo_lookup_detail_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "mo_lookup", "detail")
    return map_pages(pages, parse_mo_lookup_detail, LOOKUP_PAGE,
                     keep=("capture_id", "run_id", "entity_key", "ref", "fetched_at", "attempt"))


def mo_lookup_details(captures: DataFrame) -> DataFrame:
    p = mo_lookup_detail_pages(captures).filter(F.col("page.page_class") == "content")
    return dedupe(p.select("capture_id", *[f"page.{c}" for c, _ in LOOKUP_LABELS]), ["capture_id"])


def mo_lookup_addresses(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "mo_lookup", "addresses")
    p = map_pages(pages, parse_mo_lookup_addresses, ADDRESS_PAGE, keep=("capture_id",))
    p = p.filter(F.col("page.page_class") == "content")
    ex = p.select("capture_id", F.explode("page.rows").alias("r"))
    return dedupe(ex.select("capture_id", "r.pos", *[f"r.{c}" for c in ADDRESS_FIELDS]), ["capture_id", "pos"])


def site_base(url_col="url"):
    """Scheme and host of a capture's URL, with a trailing slash."""
    return F.concat(F.regexp_extract(F.col(url_col), "^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)", 1), F.lit("/"))


def body_with_site():
    """A page's body after its site's address and a NUL, for parsers that complete links."""
    return F.concat(site_base(), F.lit("\x00"), F.col("body"))


def mo_lookup_search_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "mo_lookup", "search").withColumn("tagged", body_with_site())
    return map_pages(pages, parse_mo_lookup_search, SEARCH_PAGE,
                     keep=("capture_id", "run_id", "profile", "entity_key", "fetched_at", "attempt"), body="tagged")
