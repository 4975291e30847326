"""One filing timeline across registries: every filing or transaction row with a typed date.

Seven registries list an entity's filings, each in its own shape: AL transactions,
CO history rows, FL annual reports, MD filing history, MO bulk filings, OH filing
listings and WY history entries.  ``filing_rows`` brings them to one shape
(filing type, filing date text, document number); ``filing_timeline`` keeps the
rows of each entity's latest usable detail page and types the date.  Each source
is read by its own extraction job, so nothing here parses a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charterbase.functions.text import squash

FILING_COLUMNS = ["capture_id", "pos", "filing_type", "filed_text", "document_id"]

# Date layouts of the registries' filing rows: a date, or a date with a 12-hour time (MD).
DATE_FORMATS = ["M/d/yyyy", "M/d/yyyy h:mm:ss a"]


def filed_on(text: Column) -> Column:
    """The first date layout that parses the squashed text, as a date; null when none does."""
    t = squash(text)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(t, F.lit(f))) for f in DATE_FORMATS])


def filing_rows(captures: DataFrame) -> DataFrame:
    """Filing rows of every registry that lists them: capture_id, pos, profile and the three texts."""
    from charterbase.plans import al, co, fl, md, mo, oh, wy

    def m(key):
        return F.col("fields").getItem(key)

    wy_title = F.col("title")
    parts = [
        ("al", al.al_transactions(captures).select("capture_id", "pos", F.col("label").alias("filing_type"),
                                                   F.col("date").alias("filed_text"),
                                                   F.col("value").alias("document_id"))),
        ("co", co.co_history(captures).select("capture_id", "pos", m("Event").alias("filing_type"),
                                              m("Date").alias("filed_text"), m("Document").alias("document_id"))),
        ("fl", fl.fl_annual_reports(captures).select(
            "capture_id", "pos", F.concat_ws(" ", F.lit("Annual Report"), m("Report Year")).alias("filing_type"),
            m("Filed Date").alias("filed_text"), F.lit(None).cast("string").alias("document_id"))),
        ("md", md.md_filing_history(captures).select(
            "capture_id", "pos", m("Item").alias("filing_type"), m("Date/Time Filed").alias("filed_text"),
            F.concat_ws("/", m("Film"), m("Folio")).alias("document_id"))),
        ("mo_bulk", mo.mo_bulk_tables(captures).filter(F.col("table_name") == "filings").select(
            "capture_id", "pos", m("Filing").alias("filing_type"), m("Date").alias("filed_text"),
            m("Document").alias("document_id"))),
        ("oh", oh.oh_filings(captures).select("capture_id", "pos", "filing_type",
                                              F.col("date_of_filing").alias("filed_text"), "document_id")),
        # WY titles read "Type - document number"
        ("wy", wy.wy_history(captures).select(
            "capture_id", "pos", F.substring_index(wy_title, " - ", 1).alias("filing_type"),
            F.col("date").alias("filed_text"),
            F.when(F.contains(wy_title, F.lit(" - ")), F.substring_index(wy_title, " - ", -1)).alias("document_id"))),
    ]
    out = None
    for profile, df in parts:
        df = df.select(*FILING_COLUMNS).withColumn("profile", F.lit(profile))
        out = df if out is None else out.unionByName(df)
    return out


def filing_timeline(rows: DataFrame, details: DataFrame) -> DataFrame:
    """Filing rows of each entity's latest usable detail page, typed and ordered by page position.

    ``rows`` is :func:`filing_rows` output; ``details`` has one (capture_id,
    state, profile, entity_key) per entity (see ``people.latest_details``).
    Columns: state, profile, entity_key, capture_id, pos, filing_type (squashed),
    filed_on (date, null when the text parses as no known layout), filed_text
    (as written), document_id (squashed, null when absent).  The join is on
    capture_id, many filing rows to one page, with no grouping.
    """
    joined = rows.drop("profile").join(details.select("capture_id", "state", "profile", "entity_key"), "capture_id")
    doc = squash(F.col("document_id"))
    return joined.select(
        "state", "profile", "entity_key", "capture_id", F.col("pos").cast("int").alias("pos"),
        squash(F.col("filing_type")).alias("filing_type"), filed_on(F.col("filed_text")).alias("filed_on"),
        "filed_text", F.when(doc != "", doc).alias("document_id"),
    )
