"""The cross-registry filing timeline: date typing and the choice of each entity's latest page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from charterbase.operators.filings import filed_on, filing_timeline


def test_filed_on_layouts(spark):
    texts = ["01/12/1996 3:39:12 AM", " 1/2/2003\t", "12/31/1999", "13/45/2001", "", None, "2001-02-03",
             "11/7/1999 12:48:24 PM"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", filed_on(F.col("t")).alias("d")).collect()}
    assert got == {0: dt.date(1996, 1, 12), 1: dt.date(2003, 1, 2), 2: dt.date(1999, 12, 31), 3: None, 4: None,
                   5: None, 6: None, 7: dt.date(1999, 11, 7)}


def test_timeline_keeps_rows_of_the_chosen_pages(spark):
    # made-up filing rows of two pages of one entity; only page 2 is the latest
    rows = spark.createDataFrame([
        (1, 0, "Old  Filing", "1/1/2000", "D1", "co"), (2, 0, " Amendment", "2/2/2002", "  ", "co"),
        (2, 1, "Annual Report", "bad date", None, "co"), (3, 0, "Stray", "3/3/2003", "X", "co"),
    ], "capture_id long, pos int, filing_type string, filed_text string, document_id string, profile string")
    details = spark.createDataFrame([("co", "2001", "history", 2, "CO")],
                                    "profile string, entity_key string, step string, capture_id long, state string")
    got = sorted(tuple(r) for r in filing_timeline(rows, details).collect())
    assert got == [("CO", "co", "2001", 2, 0, "Amendment", dt.date(2002, 2, 2), "2/2/2002", None),
                   ("CO", "co", "2001", 2, 1, "Annual Report", None, "bad date", None)]
