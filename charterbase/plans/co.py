"""Colorado: summary pages (details and registered-agent sections) and history pages."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

from charterbase.functions.arrow import map_pages
from charterbase.functions.html import parse_html
from charterbase.functions.readers import cell_texts, under_header
from charterbase.plans.common import dedupe, pages_of

LABEL_CLASSES = {"entity_conf_column_header_medium", "entity_conf_column_header_micro"}
# words in a table's title and the section they name; the first match counts
SECTIONS = {"details": "details", "registered agent": "registered_agent"}

PAIR = StructType([
    StructField("section", StringType()), StructField("pos", IntegerType()),
    StructField("label", StringType()), StructField("value", StringType()),
])
SECTIONS_PAGE = StructType([StructField("pairs", ArrayType(PAIR))])
HISTORY_PAGE = StructType([StructField("rows", ArrayType(MapType(StringType(), StringType())))])


def section_of(title: str) -> str | None:
    """The section that a table's title names, if it is one of the two that are read."""
    return next((name for words, name in SECTIONS.items() if words in title.lower()), None)


def parse_co_detail(body):
    """Label and value pairs of each section's table; a value is the cell right after its label."""
    pairs, positions = [], defaultdict(count)
    for title in parse_html(body).find_all(cls="entity_conf_table_header"):
        section, table = section_of(title.tight()), title.closest("table")
        if section is None or table is None:
            continue
        for label in table.find_all("th", pred=lambda th: LABEL_CLASSES & set(th.classes)):
            value = label.next_element_sibling()
            if value is not None and value.tag == "td":
                pairs.append({"section": section, "pos": next(positions[section]), "label": label.tight(),
                              "value": value.joined(" ")})
    return {"pairs": pairs}


def parse_co_history(body):
    """Rows of the history table by header; the first column only numbers them."""
    box = parse_html(body).find(id="box")
    header, *data = cell_texts(box and box.find("table")) or [[]]
    if len(header) < 2:
        return {"rows": []}
    # the header of the document column carries a note
    header = ["Document" if "Document" in name else name for name in header]
    return {"rows": under_header([header, *data], skip=1)}


def co_section_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "co", "detail")
    return map_pages(pages, parse_co_detail, SECTIONS_PAGE, keep=("capture_id", "run_id", "entity_key"))


def co_history_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "co", "history")
    return map_pages(pages, parse_co_history, HISTORY_PAGE, keep=("capture_id", "run_id", "entity_key"))


def co_sections(captures: DataFrame) -> DataFrame:
    """One row per label/value pair of the details and registered-agent tables."""
    p = co_section_pages(captures)
    ex = p.select("capture_id", F.explode("page.pairs").alias("p"))
    out = ex.select("capture_id", "p.section", "p.pos", "p.label", "p.value")
    return dedupe(out, ["capture_id", "section", "pos"])


def co_history(captures: DataFrame) -> DataFrame:
    """One field map per kept history row."""
    p = co_history_pages(captures)
    ex = p.select("capture_id", F.posexplode("page.rows").alias("pos", "fields"))
    out = ex.select("capture_id", F.col("pos").cast("int").alias("pos"), "fields")
    return dedupe(out, ["capture_id", "pos"])
