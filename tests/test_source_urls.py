"""Provenance URLs: never null, carrying the ID or key, equal for equal inputs."""

from __future__ import annotations

import json

from charterbase.operators.records import add_source_urls
from tests.conftest import make_captures

# made-up detail captures of the four registries that get a provenance URL
PA_DETAIL = json.dumps({"DRAWER_DETAIL_LIST": [{"LABEL": "Status", "VALUE": "Active"}]})
ROWS = [
    dict(capture_id=1, profile="pa", step="detail", ref="553126", url="https://pa.example.gov/api/x", body=PA_DETAIL),
    dict(capture_id=2, profile="pa", step="detail", ref="553126", url="https://pa.example.gov/api/y", body=PA_DETAIL),
    dict(capture_id=3, profile="oh", state="OH", step="detail", entity_key="1300000007",
         url="https://oh.example.gov/api/z",
         body='{"data": [{}, {}, {}, {}, {"firstpanel": [{"business_name": "Buckeye LLC"}]}]}'),
    dict(capture_id=4, profile="de", state="DE", step="detail", url=None,
         body="<html><body><span id='x'>1</span></body></html>"),
    dict(capture_id=5, profile="mo_lookup", state="MO", step="detail", ref="/Details?id=42",
         url="https://mo.example.gov/search/results",
         body="<html><body><div class='row'>x</div></body></html>"),
    dict(capture_id=6, profile="oh", state="OH", step="detail", entity_key="8", body='{"data": []}'),  # no record
]


def test_urls(spark):
    got = {r["capture_id"]: r["page_url"] for r in add_source_urls(make_captures(spark, ROWS)).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert all(u for u in got.values())
    assert "553126" in got[1] and got[1] == got[2]
    assert "1300000007" in got[3]
    assert got[5].startswith("https://mo.example.gov") and got[5].endswith("/Details?id=42")
