"""Search hits, the PA backfill and its snapshot and progress outputs, on made-up captures."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

from charterbase.operators import hits
from charterbase.plans import backfills
from charterbase.sources.snapshots import read_entity_objects, snapshot_versions
from tests.conftest import make_captures, table_of

PROFILES = [("PA", "backfill", "pa", 1, 100, False), ("PA", "lookup", "pa", None, None, None)]


def search_body(*members):
    """A made-up search response: ``rows`` keyed by internal ID, in page order."""
    return json.dumps({"rows": {m["ID"] or f"k{i}": m for i, m in enumerate(members)}})


def detail_body(entries):
    return json.dumps({"DRAWER_DETAIL_LIST": [{"LABEL": a, "VALUE": b} for a, b in entries]})


def hit(id_, num, title):
    return {"ID": id_, "RECORD_NUM": num, "TITLE": [title]}


def test_numeric_match_rules(spark):
    body = search_body(hit("11", "0007", "Acme LLC (0007)"), hit("0", "7", "Zero (7)"),
                       hit("12", "7a", "Bad (7a)"), hit("13", " 7 ", "Pad (7)"), hit("14", "8", "Other (8)"))
    cap = make_captures(spark, [dict(entity_key="7", body=body), dict(entity_key="x7", body=body),
                                dict(entity_key="7", body="{not json", capture_id=99)])
    got = sorted((r["entity_key"], r["id"]) for r in hits.match_hits_numeric(hits.json_search_hits(cap)).collect())
    assert got == [("7", "11"), ("7", "13")]


def test_title_match_and_names(spark):
    body = search_body(hit("1", None, '"Acme (C0001) Holdings (old)'), hit("2", None, "Beta (c0001)"),
                       {"ID": "3", "RECORD_NUM": None, "TITLE": []})
    cap = make_captures(spark, [dict(profile="ca", state="CA", entity_key="C0001", body=body)])
    hs = hits.json_search_hits(cap)
    assert [r["id"] for r in hits.match_hits_title(hs).collect()] == ["1"]
    names = {r["pos"]: r["name"] for r in hits.normalize_names(hs).collect()}
    assert names == {0: "Acme  Holdings", 1: "Beta", 2: None}
    nums = {r["pos"]: r["entity_number"] for r in hits.extract_entity_numbers(hs).collect()}
    assert nums == {0: "C0001", 1: "c0001", 2: None}


def test_former_name_split(spark):
    body = search_body({"ID": "5", "RECORD_NUM": "9", "TITLE": ["New Co (0009)", "Former Name:", "Old Co"]},
                       hit("6", "9", "Plain (x) (0009)"))
    cap = make_captures(spark, [dict(entity_key="9", body=body)])
    got = {r["pos"]: (r["name"], r["former_name"], r["entity_number"])
           for r in hits.split_former_names(hits.json_search_hits(cap)).collect()}
    assert got == {0: ("New Co", "Old Co", "0009"), 1: ("Plain", "", "0009")}


def pa_rows():
    """Keys 7..9 of a made-up PA range, plus a hot lookup key outside it."""
    ok_detail = detail_body([("Status", " Active"), ("Officers", "President\nJo Doe\n1 Main St")])
    return [
        # 7: the first matching hit has an empty detail list, the second one is taken
        dict(entity_key="7", body=search_body(hit("21", "7", "First (7)"), hit("22", "007", "Second (7)"))),
        dict(entity_key="7", step="detail", ref="21", body=detail_body([])),
        dict(entity_key="7", step="detail", ref="22", attempt=1, http_status=503, body="busy"),
        dict(entity_key="7", step="detail", ref="22", attempt=2, fetched_at=5, body=ok_detail),
        # 8: usable search, but no hit names the key
        dict(entity_key="8", body=search_body(hit("31", "80", "Other (80)"))),
        # 9: the search never came back usable
        dict(entity_key="9", http_status=500, body="oops"),
        dict(entity_key="9", attempt=2, fetched_at=3, body="{truncated"),
        # the popular lookup key lies outside any backfill range
        dict(entity_key="88888", run_id="lookup-1", body=search_body(hit("41", "88888", "Hot (88888)"))),
    ]


def test_pa_backfill_outcomes(spark):
    cap = make_captures(spark, pa_rows())
    cap = cap.unionByName(cap)  # every log row repeated
    prof = table_of(spark, "registry_profiles", PROFILES)
    got = {r["entity_key"]: r["outcome"] for r in backfills.pa_backfill(spark, cap, prof, 7, 10).collect()}
    assert got == {"7": "saved", "8": "no_hit", "9": "no_page"}


def test_pa_backfill_writes_snapshot_then_progress(spark):
    cap = make_captures(spark, pa_rows())
    prof = table_of(spark, "registry_profiles", PROFILES)
    out = tempfile.mkdtemp(prefix="pa-backfill-")
    for _ in range(2):  # the same key on the same day is replaced, not added
        backfills.pa_backfill(spark, cap, prof, 7, 10, out_root=out, run_date="2026-02-01")
    folder = os.path.join(out, "snapshots", "PA", "2026-02-01")
    assert os.listdir(folder) == ["7.json.gz"]
    with gzip.open(os.path.join(folder, "7.json.gz"), "rt", encoding="utf-8") as file:
        record = json.load(file)
    assert record["Business Entity Details"]["Status"] == "Active"
    assert record["Officers"][0]["Name"] == "Jo Doe"
    assert record["page_url"].endswith("/22")
    [version] = snapshot_versions(read_entity_objects(spark, out)).collect()
    assert (version["state"], str(version["snapshot_date"]), version["id"], version["status"]) == ("PA", "2026-02-01", 7, "Active")
    # 7 saved and 8 a confirmed absence; 9 is unfinished, so the next ID to do is 9
    marks = spark.read.parquet(os.path.join(out, "progress")).collect()
    assert {(r["kind"], r["id"]) for r in marks} == {("next", 9)}


def test_co_backfill_writes_records_and_the_end_of_the_finished_run(spark, tmp_path):
    details = """<table><tr><td class="entity_conf_table_header">Details</td></tr><tr>
      <th class="entity_conf_column_header_medium">Name</th><td>Café LLC</td></tr></table>"""
    history = '<div id="box"><table><tr><th>#</th><th>Event</th></tr><tr><td>1</td><td>Filed</td></tr></table></div>'
    seen = [("5", "detail", details), ("5", "history", history), ("6", "detail", "<p>none</p>"), ("6", "history", history),
            ("8", "detail", details)]
    cap = make_captures(spark, [{"capture_id": i, "profile": "co", "state": "CO", "entity_key": key, "step": step, "body": body}
                                for i, (key, step, body) in enumerate(seen + seen[:2])])
    prof = table_of(spark, "registry_profiles", [("CO", "backfill", "co", 1, 100, True)])
    out = str(tmp_path / "co")
    rows = backfills.co_backfill(spark, cap, prof, 5, 8, out_root=out).collect()
    assert sorted((r["entity_key"], r["outcome"], r["n_history"]) for r in rows) == [
        ("5", "saved", 1), ("6", "empty", None), ("7", "no_page", None), ("8", "no_page", None)]
    [record] = spark.read.text(f"{out}/records").collect()
    assert json.loads(record[0]) == {"ID": 5, "Details": {"Name": "Café LLC"}, "History and Documents": [{"Event": "Filed"}]}
    assert "Café" in record[0]
    assert [r["id"] for r in spark.read.parquet(f"{out}/progress").collect()] == [6]


def test_wy_backfill_quarantines_pages_without_a_link(spark, tmp_path):
    hit = 'x|<li class="rowRegular"><a href="http://wy.example/1">Acme</a></li>'
    page = '<span class="fieldLabel">Name</span><span class="fieldData">Acme</span>'
    cap = make_captures(spark, [
        {"profile": "wy", "state": "WY", "entity_key": "2020-000000001", "body": hit},
        {"profile": "wy", "state": "WY", "entity_key": "2020-000000001", "step": "detail", "ref": "http://wy.example/1", "body": page},
        {"profile": "wy", "state": "WY", "entity_key": "2020-000000002", "body": "x|nothing found"}])
    out = str(tmp_path / "wy")
    rows = backfills.wy_backfill(spark, cap, 2020, 1, 3, out_root=out).collect()
    assert sorted(map(tuple, rows)) == [("2020-000000001", "saved"), ("2020-000000002", "no_hit"), ("2020-000000003", "no_page")]
    assert [json.loads(r[0])["General information"] for r in spark.read.text(f"{out}/records").collect()] == [{"Name": "Acme"}]
    assert [(r["entity_key"], r["reason"], r["body"]) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [
        ("2020-000000002", "no_link", "x|nothing found")]
