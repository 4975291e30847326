"""Florida detail pages: filing information, addresses, officers and annual reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

from charterbase.functions.arrow import map_pages
from charterbase.functions.html import Node, parse_html, row_cells, table_rows
from charterbase.functions.readers import text_until
from charterbase.functions.text import trim_ws
from charterbase.plans.common import dedupe, pages_of

# Filing-information labels that are extracted; others on the page are ignored.
FILING_LABELS = [
    ("document_number", "Document Number"),
    ("fei_ein_number", "FEI/EIN Number"),
    ("date_filed", "Date Filed"),
    ("state", "State"),
    ("status", "Status"),
    ("last_event", "Last Event"),
    ("event_date_filed", "Event Date Filed"),
    ("event_effective_date", "Event Effective Date"),
]
OFFICER_SECTIONS = {"Officer/Director Detail": "officers", "Authorized Person(s) Detail": "authorized_persons"}
MAILING = "Mailing Address"
AGENT = "Registered Agent Name & Address"
ANNUAL = "Annual Reports"

OFFICER = StructType([
    StructField("section", StringType()), StructField("pos", IntegerType()), StructField("title", StringType()),
    StructField("name", StringType()), StructField("address", StringType()),
])
PAGE = StructType(
    [StructField("heading", StringType())]
    + [StructField(c, StringType()) for c, _ in FILING_LABELS]
    + [
        StructField("mailing_address", StringType()),
        StructField("registered_agent", StringType()),
        StructField("agent_name", StringType()),
        StructField("officers", ArrayType(OFFICER)),
        StructField("annual_reports", ArrayType(MapType(StringType(), StringType()))),
    ]
)


def address_under(heading: Node | None) -> tuple[str | None, str | None]:
    """The address after a section's heading, which is the first span with a div, and the text of the span before it."""
    spans = [n for n in heading.next_siblings() if isinstance(n, Node) and n.tag == "span"] if heading else []
    boxes = [span.find("div") for span in spans]
    at = next((i for i, box in enumerate(boxes) if box), None)
    if at is None:
        return None, None
    return boxes[at].joined(", "), spans[at - 1].trimmed() if at else None


def person(pos: int, section: str, title: Node) -> dict:
    """An entry of an officer section: its name stands between the title's span and the span of the address."""
    name, address = text_until(title, "span")
    box = address and address.find("div")
    return {"section": section, "pos": pos, "title": title.text().rpartition("\xa0")[2].strip(),
            "name": name if address and name else None, "address": (box.joined(", ") if box else None) or None}


def annual_reports(section: Node | None) -> list[dict[str, str]]:
    """Rows by header; a short row ends early."""
    rows = table_rows(section.find("table")) if section and section.find("table") else []
    header = [cell.trimmed() for row in rows[:1] for cell in row_cells(row) if cell.has_class("AnnualReportHeader")]
    return [dict(zip(header, [cell.trimmed() for cell in row_cells(row, ("td",))])) for row in rows[1:]]


def parse_fl_detail(body):
    detail = parse_html(body).find("div", cls="searchResultDetail")
    blocks = detail.find_all("div", cls="detailSection") if detail else []
    title, filing = (next((b for b in blocks if b.has_class(name)), None) for name in ("corporationName", "filingInformation"))
    values = {label.trimmed(): label.next_element_sibling("span") for label in (filing.find_all("label") if filing else [])}
    headings = {heading.trimmed(): heading for heading in (block.find("span") for block in blocks) if heading}
    mailing, _ = address_under(headings.get(MAILING))
    agent, agent_name = address_under(headings.get(AGENT))
    people = [[person(pos, section, span) for pos, span in enumerate(
        headings[name].parent.find_all("span", pred=lambda n: "Title" in n.text()))]
        for name, section in OFFICER_SECTIONS.items() if name in headings]
    return {
        "heading": title.joined(", ") if title else None,
        **{column: (values[label].trimmed() if values[label] else "") if label in values else None
           for column, label in FILING_LABELS},
        "mailing_address": mailing,
        "registered_agent": f"{agent_name} {agent}" if agent is not None and agent_name else agent,
        "agent_name": agent_name,
        "officers": [entry for section in people for entry in section],
        "annual_reports": annual_reports(headings[ANNUAL].closest("div") if ANNUAL in headings else None),
    }


def fl_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "fl", "detail")
    parsed = map_pages(pages, parse_fl_detail, PAGE, keep=("capture_id", "run_id", "entity_key"))
    return dedupe(parsed.filter(F.col("page").isNotNull()), ["capture_id"])


def split_type_and_name_cols(heading: Column):
    """(type, name) of an FL heading: split at the first comma, type tidied.

    Type is the part before the comma, lower-cased, without the word 'florida',
    trimmed, then its first letter upper-cased (not every word, as ``initcap``
    would).  Without a comma both come from the whole text.
    """
    text = trim_ws(heading)
    has_comma = text.contains(",")
    before = F.when(has_comma, F.substring_index(text, ",", 1)).otherwise(text)
    after = F.when(has_comma, F.regexp_extract(text, "(?s)^[^,]*,(.*)$", 1)).otherwise(text)
    kind = trim_ws(F.replace(F.lower(before), F.lit("florida"), F.lit("")))
    kind = F.concat(F.upper(F.substring(kind, 1, 1)), F.substring(kind, 2, 1 << 30))
    return kind, trim_ws(after)


def _type_and_name(df: DataFrame, heading: str):
    kind, name = split_type_and_name_cols(F.col(heading))
    return df.withColumn("type", kind).withColumn("name", name)


def split_type_and_name(captures: DataFrame) -> DataFrame:
    """Type and name from the corporationName heading of each FL detail page."""
    p = fl_pages(captures).select("capture_id", F.col("page.heading").alias("heading"))
    return _type_and_name(p, "heading").select("capture_id", "type", "name")


def fl_filing_info(captures: DataFrame) -> DataFrame:
    p = fl_pages(captures).select("capture_id", "page.*")
    p = _type_and_name(p, "heading")
    return p.select("capture_id", "name", "type", *[c for c, _ in FILING_LABELS])


def fl_addresses(captures: DataFrame) -> DataFrame:
    p = fl_pages(captures)
    return p.select("capture_id", "page.mailing_address", "page.registered_agent")


def fl_officers(captures: DataFrame) -> DataFrame:
    p = fl_pages(captures)
    ex = p.select("capture_id", F.explode("page.officers").alias("o"))
    return ex.select("capture_id", "o.section", "o.pos", "o.title", "o.name", "o.address")


def fl_annual_reports(captures: DataFrame) -> DataFrame:
    p = fl_pages(captures)
    ex = p.select("capture_id", F.posexplode("page.annual_reports").alias("pos", "fields"))
    return ex.select("capture_id", F.col("pos").cast("int").alias("pos"), "fields")
