"""WY quarantine: search results without a link and filing pages that never yielded a section."""

from __future__ import annotations

from charterbase.operators.records import quarantine_pages
from tests.conftest import make_captures

# made-up WY responses: a pipe-delimited partial search answer and filing pages
LINKED = "x|<ul><li class='rowRegular'><a href='/Filing?id=1'>Acme</a></li></ul>|y"
UNLINKED = "x|<ul><li class='rowRegular'>No records</li></ul>|y"
FILLED = "<div><span class='fieldLabel'>Status:</span><span class='fieldData'> Active </span></div>"
EMPTY = "<div><p>Please wait</p></div>"
KEY = dict(profile="wy", state="WY", url="https://wy.example.gov/search")

ROWS = [
    dict(capture_id=1, entity_key="2020-000000001", step="search", body=LINKED, **KEY),
    dict(capture_id=2, entity_key="2020-000000002", step="search", body=UNLINKED, **KEY),
    # detail of key 1: empty first, filled on the retry, so it is not quarantined
    dict(capture_id=3, entity_key="2020-000000001", step="detail", attempt=1, body=EMPTY, **KEY),
    dict(capture_id=4, entity_key="2020-000000001", step="detail", attempt=2, fetched_at=5, body=FILLED, **KEY),
    # detail of key 3: empty on every attempt; the last attempt's body is kept
    dict(capture_id=5, entity_key="2020-000000003", step="detail", attempt=1, body=EMPTY, **KEY),
    dict(capture_id=6, entity_key="2020-000000003", step="detail", attempt=2, fetched_at=5,
         body=EMPTY + "<!-- second -->", **KEY),
]


def test_rejects(spark):
    cap = make_captures(spark, ROWS)
    cap = cap.unionByName(cap.limit(2))  # repeated log rows count once
    got = {(r["entity_key"], r["step"]): (r["capture_id"], r["reason"], r["body"])
           for r in quarantine_pages(cap).collect()}
    assert got == {
        ("2020-000000002", "search"): (2, "no_link", UNLINKED),
        ("2020-000000003", "detail"): (6, "empty_page", EMPTY + "<!-- second -->"),
    }
