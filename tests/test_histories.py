"""Periods of equal status and agent, the index of names, and outages, on small made-up tables."""

from __future__ import annotations

import json
import random

from charterbase.operators import histories
from charterbase.operators.entities import entity_directory
from tests.conftest import make_captures


def wy_page(**fields):
    return "".join(f'<span class="fieldLabel">{n}</span><span class="fieldData">{v}</span>' for n, v in fields.items())


def test_periods_join_over_stretches_of_time(spark):
    hour = 3600
    shown = [(0, "Active"), (5, " ACTIVE "), (2 * hour, "active"), (3 * hour, "Closed"), (3 * hour, "Active"), (9 * hour, ""),
             (10 * hour, "Active")]
    rows = [{"profile": "wy", "step": "detail", "capture_id": i, "fetched_at": at, "body": wy_page(Status=s)}
            for i, (at, s) in enumerate(shown)]
    rows.append({"profile": "wy", "step": "detail", "capture_id": 99, "fetched_at": 1, "http_status": 500, "body": wy_page(Status="Gone")})
    random.Random(2).shuffle(rows)
    log = make_captures(spark, rows)
    found = sorted(histories.entity_history(log.unionByName(log)).collect(), key=lambda r: r.period)
    assert [(r.period, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.status, r.agent, r.pages) for r in found] == [
        (1, 0, 3, "active", None, 3), (2, 3, 3, "closed", None, 1), (3, 3, None, "active", None, 2)]


def test_nc_status_is_never_that_of_annual_reports(spark):
    page = ('<section class="usa-section usa-section--singleEntry"><span>Annual Report Status:</span> Late<br>'
            '<span>Status:</span> Current-Active</section>')
    log = make_captures(spark, [{"profile": "nc", "step": "detail", "body": page}])
    assert [r.status for r in histories.entity_history(log).collect()] == ["current-active"]


def test_names_by_kind(spark):
    def ny(**doc):
        return json.dumps(doc)

    log = make_captures(spark, [
        {"profile": "wy", "entity_key": "1", "step": "detail", "fetched_at": 0, "body": wy_page(Name="Café Ørn, Inc.")},
        {"profile": "wy", "entity_key": "1", "step": "detail", "fetched_at": 1, "body": wy_page(Name="New Co")},
        {"profile": "wy", "entity_key": "1", "step": "detail", "fetched_at": 2, "body": wy_page(Name="--")},
        {"profile": "ny", "entity_key": "1", "step": "detail", "body": ny(entityName="NEW CO.")},
        {"profile": "ny", "entity_key": "1", "step": "assumed_names", "body": ny(rows=[{"assumedName": "Ny 2"}, {"assumedName": "new co"}, {}])},
        {"profile": "pa", "entity_key": "7", "step": "search", "body": json.dumps({"rows": {
            "5": {"ID": 5, "RECORD_NUM": "07", "TITLE": ["Acme (7)", "Former Name: Old Acme"]},
            "6": {"ID": 6, "RECORD_NUM": "8", "TITLE": ["Other (8)"]}}})},
    ])
    assert {(r.profile, r.search_name, r.kind, r.entities) for r in histories.name_index(log.unionByName(log)).collect()} == {
        ("wy", "cafeørninc", "former", 1), ("wy", "newco", "current", 2), ("ny", "newco", "current", 2), ("ny", "ny2", "assumed", 1),
        ("pa", "acme", "current", 1), ("pa", "oldacme", "former", 1)}


def test_outages_match_a_walk_over_the_log(spark):
    choice = random.Random(3)
    answers = [(200, "text"), (404, None), (200, " "), (403, "no"), (429, None), (500, "x"), (None, None)]
    rows = []
    for i in range(400):
        status, body = choice.choice(answers[:2] if i % 50 < 20 else answers[2:])
        rows.append({"capture_id": i, "state": "PA" if i % 3 else "NY", "profile": "pa" if i % 3 else "ny", "http_status": status,
                     "body": body, "fetched_at": 400 * (i // 2), "entity_key": str(i % 7)})
    expected = []
    for state in ("PA", "NY"):
        run = []
        for row in [r for r in rows if r["state"] == state] + [None]:
            if row and not (row["http_status"] == 404 or row["body"] == "text"):
                run.append(row)
            elif run:
                expected.append((state, run[0]["capture_id"], row and row["fetched_at"], len(run), sum(
                    r["http_status"] in (403, 429) for r in run), len({r["entity_key"] for r in run})))
                run = []
    choice.shuffle(rows)
    log = make_captures(spark, rows)
    start = log.agg({"fetched_at": "min"}).first()[0]
    found = [(r.state, r.first_capture_id, r.ended_at and (r.ended_at - start).total_seconds(), r.attempts, r.refused, r.requests)
             for r in histories.site_outages(log.unionByName(log)).collect()]
    assert sorted(found, key=lambda r: r[1]) == sorted(expected, key=lambda r: r[1])


def test_directory_takes_the_latest_page_even_without_facts(spark):
    pages = [(0, wy_page(Name="Acme")), (1, "<p>Nothing to read here</p>")]
    log = make_captures(spark, [{"profile": "wy", "state": "WY", "step": "detail", "fetched_at": at, "body": b} for at, b in pages])
    assert [(r.source_capture_id, r.name) for r in entity_directory(log).collect()] == [(2, None)]
