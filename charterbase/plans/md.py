"""Maryland: entity pages (general items, filing history) and property pages (two tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, MapType, StringType, StructField, StructType

from charterbase.functions.arrow import map_pages
from charterbase.functions.html import parse_html
from charterbase.functions.readers import cell_texts, lines, squash, under_header
from charterbase.plans.common import dedupe, pages_of

ITEM = StructType([
    StructField("pos", IntegerType()), StructField("label", StringType()),
    StructField("lines", ArrayType(StringType())),
])
GRID = ArrayType(MapType(StringType(), StringType()))
DETAIL_PAGE = StructType([
    StructField("general", ArrayType(ITEM)),
    StructField("filing_history", GRID),
])
PROPERTY_PAGE = StructType([
    StructField("annual_reports", GRID),
    StructField("assessments", GRID),
    StructField("has_assessments", BooleanType()),
])


def parse_md_detail(body):
    """The labelled items of an entity page, and its filing history by header."""
    root = parse_html(body)
    items = [(item.find(cls="fp_formItemLabel"), item.find(cls="fp_formItemData"))
             for item in root.find_all(cls="fp_formItem")]
    general = [{"label": squash(label.tight().rstrip(":")), "lines": lines(data)} for label, data in items if label and data]
    return {
        "general": [{"pos": pos, **item} for pos, item in enumerate(general)],
        "filing_history": under_header(cell_texts(root.find("table", id="tblFilingHistory"))),
    }


def parse_md_property(body):
    """The first table of a property page lists annual reports, the second assessments."""
    reports, assessments, *_ = [*parse_html(body).find_all("table"), None, None]
    return {
        "annual_reports": under_header(cell_texts(reports)),
        "assessments": under_header(cell_texts(assessments)),
        "has_assessments": assessments is not None,
    }


KEEP = ("capture_id", "run_id", "entity_key")


def md_detail_pages(captures: DataFrame) -> DataFrame:
    return map_pages(pages_of(captures, "md", "detail"), parse_md_detail, DETAIL_PAGE, keep=KEEP)


def md_property_pages(captures: DataFrame) -> DataFrame:
    return map_pages(pages_of(captures, "md", "property"), parse_md_property, PROPERTY_PAGE, keep=KEEP)


def md_general(captures: DataFrame) -> DataFrame:
    ex = md_detail_pages(captures).select("capture_id", F.explode("page.general").alias("g"))
    return dedupe(ex.select("capture_id", "g.pos", "g.label", "g.lines"), ["capture_id", "pos"])


def md_filing_history(captures: DataFrame) -> DataFrame:
    ex = md_detail_pages(captures).select("capture_id", F.posexplode("page.filing_history").alias("pos", "fields"))
    return dedupe(ex.select("capture_id", F.col("pos").cast("int").alias("pos"), "fields"), ["capture_id", "pos"])


def md_property_tables(captures: DataFrame) -> DataFrame:
    """Rows of both property tables from one pass over the pages."""
    tables = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(f"page.{name}").alias("rows"))
                       for name in ("annual_reports", "assessments")])
    ex = md_property_pages(captures).select("capture_id", F.explode(tables).alias("t"))
    rows = ex.select("capture_id", "t.table_name", F.posexplode("t.rows").alias("pos", "fields"))
    return dedupe(rows.withColumn("pos", F.col("pos").cast("int")), ["capture_id", "table_name", "pos"])
