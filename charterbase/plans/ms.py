"""Mississippi print-view pages: name history, business information, agent, officers.

Each section is anchored on the first ``div`` inside ``#printDiv2`` whose text
contains the section title; the first ``table.subTable`` after it holds the rows.
"""

from __future__ import annotations

from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from charterbase.functions.arrow import map_pages
from charterbase.functions.html import Node, parse_html, row_cells, table_rows
from charterbase.functions.readers import squash
from charterbase.plans.common import dedupe, map_last_wins, pages_of

NAME_ROW = StructType([StructField("pos", IntegerType()), StructField("name", StringType()),
                       StructField("name_type", StringType())])
PAIR = StructType([StructField("label", StringType()), StructField("value", StringType())])
OFFICER = StructType([StructField("pos", IntegerType()), StructField("name", StringType()),
                      StructField("title", StringType())])
PAGE = StructType([
    StructField("name_history", ArrayType(NAME_ROW)),
    StructField("business_info", ArrayType(PAIR)),
    StructField("registered_agent", StringType()),
    StructField("officers", ArrayType(OFFICER)),
])


def section_rows(elements: list[Node], title: str) -> list[list[Node]]:
    """Cells by row of the first ``subTable`` that starts after the first div holding ``title``."""
    rest = dropwhile(lambda n: n.tag != "div" or title not in n.text(), elements)
    table = next((n for n in rest if n.tag == "table" and n.has_class("subTable")), None)
    return [row_cells(row, ("td",)) for row in table_rows(table)] if table else []


def parse_ms_detail(body):
    """The four sections of the print view; names and officers stand in tables with a header and three columns or more."""
    main = parse_html(body).find("div", id="printDiv2")
    elements = list(main.iter()) if main else []
    names, officers = ([row for row in section_rows(elements, title)[1:] if len(row) >= 3]
                       for title in ("Name History", "Officers & Directors"))
    agent = [cell for row in section_rows(elements, "Registered Agent") for cell in row]
    return {
        "name_history": [{"pos": pos, "name": squash(row[0].text()), "name_type": squash(row[2].text())}
                         for pos, row in enumerate(names)],
        "business_info": [{"label": squash(row[0].text()).rstrip(":"), "value": squash(row[1].text())}
                          for row in section_rows(elements, "Business Information") if len(row) == 2],
        "registered_agent": squash(agent[0].text()) if agent else "",
        "officers": [{"pos": pos, "name": squash(row[0].joined(" ")), "title": squash(row[2].text())}
                     for pos, row in enumerate(officers)],
    }


def ms_detail_pages(captures: DataFrame) -> DataFrame:
    pages = pages_of(captures, "ms", "detail")
    return map_pages(pages, parse_ms_detail, PAGE, keep=("capture_id", "run_id", "entity_key", "ref"))


def ms_name_history(captures: DataFrame) -> DataFrame:
    ex = ms_detail_pages(captures).select("capture_id", F.explode("page.name_history").alias("r"))
    return dedupe(ex.select("capture_id", "r.pos", "r.name", "r.name_type"), ["capture_id", "pos"])


def ms_business_info(captures: DataFrame) -> DataFrame:
    """One row per page; a page without the print view has no fields and no agent."""
    p = ms_detail_pages(captures)
    out = p.select("capture_id", map_last_wins(F.col("page.business_info")).alias("fields"),
                   F.col("page.registered_agent").alias("registered_agent"))
    return dedupe(out, ["capture_id"])


def ms_officers(captures: DataFrame) -> DataFrame:
    ex = ms_detail_pages(captures).select("capture_id", F.explode("page.officers").alias("r"))
    return dedupe(ex.select("capture_id", "r.pos", "r.name", "r.title"), ["capture_id", "pos"])
