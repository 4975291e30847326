"""The declared-spec extractor: DataFrame pass and SQL table function agree, bad pages become error rows."""

from __future__ import annotations

import json

from charterbase.operators.extract import extract_pages, register_extract_udtf
from tests.conftest import make_captures

SPEC = [
    {"name": "name", "kind": "field", "select": {"tag": "h1"}, "text": "squash"},
    {"name": "general", "kind": "pairs", "label": {"cls": "lbl"}, "value": {"cls": "val"}, "text": "trim"},
    {"name": "filings", "kind": "grid", "table": {"id": "f"}, "text": "tight", "ragged": "drop"},
    {"name": "docs", "kind": "list", "item": {"tag": "li"}, "text": "squash"},
]
# made-up registry pages: a full one, a ragged grid, and a page with no matches
PAGES = [
    "<h1> Acme \n LLC</h1><span class=lbl>Status</span><span class=val> Active </span>"
    "<span class=lbl>Type</span><span class=val>LLC</span>"
    "<table id=f><tr><th>Date</th><th>Kind</th></tr><tr><td>1/2/2000</td><td>Art<b>icles</b></td></tr>"
    "<tr><td>only one</td></tr></table><ul><li>a  b</li><li>c</li></ul>",
    "<p>nothing here</p>",
]


def _rows(df):
    return sorted((r["capture_id"], r["item"], r["pos"], r["key"], r["value"], r["error"]) for r in df.collect())


def test_dataframe_pass_and_sql_function_agree(spark):
    pages = make_captures(spark, [dict(capture_id=i, profile="wy", step="detail", body=b)
                                  for i, b in enumerate(PAGES)])
    by_df = extract_pages(pages, SPEC)
    got = _rows(by_df)
    assert (0, "name", 0, None, "Acme LLC", None) in got
    assert (0, "general", 0, "Status", "Active", None) in got
    assert (0, "filings", 0, "Kind", "Articles", None) in got
    assert not [r for r in got if r[1] == "filings" and r[2] == 1]  # the ragged row is dropped
    assert (1, "name", 0, None, None, None) in got

    register_extract_udtf(spark, "extract_page_t")
    pages.createOrReplaceTempView("pages_t")
    by_sql = spark.sql(
        "SELECT p.capture_id, e.item, e.pos, e.key, e.value, e.error FROM pages_t p, "
        f"LATERAL extract_page_t(p.body, '{json.dumps(SPEC)}') e")
    assert _rows(by_sql) == got
