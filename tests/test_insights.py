"""Control groups, agents, field coverage, lookup latency and skipped IDs on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from charterbase.operators import freshness, insights, skipped
from charterbase.operators.components import connected
from tests.conftest import make_captures, table_of


def test_long_chains_and_hubs_are_connected(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    hub = [("h000", f"h{i:03}") for i in range(1, 300)] + [("h005", "h006"), ("x", "x")]
    random.Random(1).shuffle(chain)
    found = {r.node: r.root for r in connected(spark.createDataFrame(chain + hub, "a string, b string")).collect()}
    assert found == {**{f"c{i:03}": "c000" for i in range(201)}, **{f"h{i:03}": "h000" for i in range(300)}}


def wy_page(*parties):
    items = "".join(f'<li class="rowRegular"><div class="resHist2"><b class="resultField">n</b>{n}</div>'
                    f'<div class="resHist3"><b class="resultField">a</b>{a}</div></li>' for n, a in parties)
    return f'<div id="divParties">{items}</div>'


def test_control_groups_join_over_shared_people(spark):
    jo, al, zoe = ("Jo  Doe", "1 Main St."), ("Al Roe", "2 Oak"), ("Zoe", "")
    pages = {"1": wy_page(jo), "2": wy_page(("JO DOE", "1 main st"), al), "3": wy_page(al, zoe), "4": wy_page(zoe), "5": wy_page(("Jo Doe", "9 Elm"))}
    log = make_captures(spark, [{"profile": "wy", "state": "WY", "entity_key": k, "step": "detail", "body": b} for k, b in pages.items()])
    found = insights.control_groups(log.unionByName(log)).collect()
    assert sorted(map(tuple, found)) == [("wy", k, "wy/1", 3) for k in "123"]


def de_page(agent):
    return f'<span id="ctl00_ContentPlaceHolder1_lblAgentName">{agent}</span>'


def test_tied_agents_share_a_rank(spark):
    agents = {"1": "Big  Co", "2": "BIG CO", "3": "Ann", "4": "Bob", "5": " "}
    rows = [{"profile": "de", "state": "DE", "entity_key": k, "step": "detail", "fetched_at": 5, "body": de_page(a)} for k, a in agents.items()]
    rows.append({**rows[2], "fetched_at": 1, "body": de_page("Earlier")})
    rows.append({**rows[3], "fetched_at": 9, "body": de_page("")})  # a later page without an agent doesn't count
    assert sorted(map(tuple, insights.agent_load(make_captures(spark, rows)).collect())) == [
        ("DE", "ann", 1, 2), ("DE", "big co", 2, 1), ("DE", "bob", 1, 2)]


def test_vanished_labels_show_no_page(spark):
    def page(*labels):
        return "".join(f'<span class="fieldLabel">{n}</span><span class="fieldData">{v}</span>' for n, v in labels)

    month = 31 * 86_400
    log = make_captures(spark, [{"profile": "wy", "step": "detail", "fetched_at": at, "body": body} for at, body in [
        (0, page(("Name", "Acme"), ("Phone", "1"))), (1, page(("Name", "B"), ("Phone", ""))), (month, page(("Name", "C"))), (month, None)]])
    found = {(r.field, r.month.month): (r.pages, r.filled) for r in insights.field_coverage(log.unionByName(log)).collect()}
    assert found == {("Name", 1): (2, 2), ("Phone", 1): (2, 1), ("Name", 2): (2, 1), ("Phone", 2): (2, 0)}


def test_nearest_event_against_all_pairs(spark):
    start, draw = dt.datetime(2026, 1, 5), random.Random(2)
    events = [(k, i, start + dt.timedelta(seconds=draw.randrange(300))) for i in range(60) for k in draw.choice(["a", "a", "b"])]
    asked = [(draw.choice("aabc"), i, start + dt.timedelta(seconds=draw.randrange(-20, 320))) for i in range(200)]
    found = freshness.nearest_event(spark.createDataFrame(asked, "key string, id long, at timestamp"),
                                    spark.createDataFrame(events, "key string, event long, at timestamp"), ["key"], stretch=30)
    found = {r.id: (r.event, r.event_at) for r in found.collect()}
    assert len(found) == len(asked)
    for key, i, at in asked:
        own = [(t, e) for k, e, t in events if k == key]
        past, future = [x for x in own if x[0] <= at], [(t, -e) for t, e in own if t > at]
        best = max(past) if past else min(future, default=(None, None))
        assert found[i] == ((best[1] if past or best[1] is None else -best[1]), best[0])


def test_latency_of_unanswerable_requests(spark):
    start = dt.datetime(2026, 1, 5)
    log = make_captures(spark, [{"profile": "de", "state": "DE", "entity_key": "7", "step": s, "ref": "r", "fetched_at": at, "body": b}
                                for s, at, b in [("detail", 10, de_page("Ann")), ("detail", 30, de_page("")), ("detail", 50.5, de_page("Bob"))]])
    asked = [(1, " de ", " 7", 20), (2, "DE", "7", 5), (3, "DE", "8", 5), (4, "XX", "7", 5), (5, "DE", None, 5), (6, "de", "7", 60)]
    requests = table_of(spark, "lookup_requests", [(i, s, k, start + dt.timedelta(seconds=t)) for i, s, k, t in asked])
    profiles = table_of(spark, "registry_profiles", [("DE", "lookup", "de", None, None, None)])
    assert sorted(map(tuple, freshness.lookup_latency(requests, log, profiles).collect())) == [
        (1, "de", 1, -10.0), (2, "de", 1, 5.0), (3, "de", None, None), (4, None, None, None), (5, "de", None, None), (6, "de", 3, -9.5)]


def test_skipped_ids_of_all_checkpoint_kinds(spark, monkeypatch):
    monkeypatch.setattr(skipped, "STRETCH", 4)
    lines = table_of(spark, "progress_lines", [
        ("co/progress_10_30.txt", 1, "21"), ("oh/progress_5_9.txt", 1, "8"), ("oh/progress_7_20.txt", 1, "9"),
        ("mo/progress_1_5.txt", 1, "2"), ("mo/progress_1_5.txt", 2, "3"), ("mo/progress_1_5.txt", 3, "9"), ("mo/progress_1_5.txt", 4, "3")])
    known = [("CO", i, "saved") for i in (10, 12, 13, 14, 15, 16, 19, 20, 25)] + [("CO", 11, "no_page"), ("CO", 17, "empty"),
             ("OH", 6, "saved"), ("MO", 2, "saved"), ("MO", 3, "challenge"), ("MO", 9, "challenge")]
    found = skipped.skipped_ids(lines, spark.createDataFrame(known, "state string, id long, outcome string"))
    assert sorted(map(tuple, found.collect())) == [
        ("CO", 11, "no_page"), ("CO", 18, "no_page"), ("CO", 21, "no_page"), ("MO", 3, "challenge"),
        ("OH", 5, "no_page"), ("OH", 7, "no_page"), ("OH", 8, "no_page")]


def test_gaps_cover_what_is_not_taken(spark):
    row = spark.sql("select 3L as low, 9L as high, array(1L, 4L, 5L, 9L, 12L) as taken")
    found = row.select(F.inline(skipped.gaps(F.col("low"), F.col("high"), F.col("taken")))).collect()
    assert sorted(map(tuple, found)) == [(3, 3), (6, 8)]
