"""Record validity per registry rule, on made-up detail pages."""

from __future__ import annotations

import json

from charterbase.operators.records import filter_valid_records
from tests.conftest import make_captures


def oh_body(n_panels, name):
    """A made-up OH detail response: ``data`` panels, the fifth holding the entity."""
    panels = [{"p": i} for i in range(n_panels)]
    if n_panels >= 5:
        panels[4] = {"firstpanel": [{"business_name": name, "status": "Active"}]}
    return json.dumps({"data": panels})


ROWS = [
    dict(capture_id=1, profile="pa", step="detail", body=json.dumps(
        {"DRAWER_DETAIL_LIST": [{"LABEL": "Status", "VALUE": "Active"}]})),
    dict(capture_id=2, profile="pa", step="detail", body=json.dumps({"DRAWER_DETAIL_LIST": []})),
    dict(capture_id=3, profile="oh", state="OH", step="detail", body=oh_body(5, "Buckeye LLC")),
    dict(capture_id=4, profile="oh", state="OH", step="detail", body=oh_body(5, "")),
    dict(capture_id=5, profile="oh", state="OH", step="detail", body=oh_body(3, "x")),
    dict(capture_id=6, profile="ny", state="NY", step="detail", body='{"entityName": "Empire Inc"}'),
    dict(capture_id=7, profile="ny", state="NY", step="detail", body="   "),
    # a search page is no detail record, and a failed fetch is rejected
    dict(capture_id=8, profile="pa", step="search", body="{}"),
    dict(capture_id=9, profile="pa", step="detail", http_status=503, body="busy"),
]


def test_validity_reasons(spark):
    cap = make_captures(spark, ROWS)
    cap = cap.unionByName(cap.limit(2))  # repeated log rows count once
    got = {r["capture_id"]: (r["profile"], r["valid"], r["reason"]) for r in filter_valid_records(cap).collect()}
    assert got == {
        1: ("pa", True, None), 2: ("pa", False, "no_detail_list"),
        3: ("oh", True, None), 4: ("oh", False, "no_name"), 5: ("oh", False, "no_name"),
        6: ("ny", True, None), 7: ("ny", False, "empty_record"),
        9: ("pa", False, "no_detail_list"),
    }
