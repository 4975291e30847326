"""Attempt labels, the first usable attempt and the retry backlog, against plain Python versions."""

from __future__ import annotations

import datetime as dt

from charterbase.operators import attempts
from charterbase.schemas import REQUEST_KEY
from tests.conftest import make_captures, table_of

# Two made-up policies: "xa" retries everything up to 3 counted attempts, a 429
# does not use up an attempt and 403 means blocked; "xb" retries only 429 and 503.
POLICIES = [
    ("xa", 3, [404], [], 1.0, 2.0, 10.0, False, 429, 60.0, [403], ["read_timeout"]),
    ("xb", 2, [], [429, 503], 5.0, 1.0, 5.0, True, None, None, [], []),
]

PAGE = "<html><body>content</body></html>"

ROWS = [
    # xa request A: 500, 429 (uncounted), 500, 200 ok
    dict(profile="xa", entity_key="A", attempt=1, fetched_at=0, http_status=500, body="err"),
    dict(profile="xa", entity_key="A", attempt=2, fetched_at=10, http_status=429, body=""),
    dict(profile="xa", entity_key="A", attempt=3, fetched_at=20, http_status=500, body="err"),
    dict(profile="xa", entity_key="A", attempt=4, fetched_at=30, http_status=200, body=PAGE),
    # xa request B: three failures, the third one exhausts the policy
    dict(profile="xa", entity_key="B", attempt=1, fetched_at=0, http_status=None, error_kind="connect_error"),
    dict(profile="xa", entity_key="B", attempt=2, fetched_at=5, http_status=200, body="  \t "),
    dict(profile="xa", entity_key="B", attempt=3, fetched_at=9, http_status=502, body=None),
    # xa request C: 404 is final, 403 is blocked, a read timeout is a final error
    dict(profile="xa", entity_key="C", attempt=1, fetched_at=0, http_status=404, body="nf"),
    dict(profile="xa", entity_key="C", step="detail", attempt=1, fetched_at=0, http_status=403, body="no"),
    dict(profile="xa", entity_key="C", step="history", attempt=1, fetched_at=0, http_status=None,
         error_kind="read_timeout"),
    # xb: 500 is not in the retried list, so it fails at once; 503 is retried
    dict(profile="xb", entity_key="D", attempt=1, fetched_at=0, http_status=500, body="x"),
    dict(profile="xb", entity_key="E", attempt=1, fetched_at=0, http_status=503, body="x", retry_after_s=7),
    dict(profile="xb", entity_key="F", attempt=1, fetched_at=0, http_status=None, error_kind="connect_error"),
    # a late row: attempt 2 logged with an earlier fetch time than attempt 1's
    dict(profile="xb", entity_key="G", attempt=1, fetched_at=50, http_status=503, body="x"),
    dict(profile="xb", entity_key="G", attempt=2, fetched_at=40, http_status=200, body=PAGE),
]


def brute_labels(rows, policies):
    pol = {p[0]: p for p in policies}
    labels = {}
    for i, r in enumerate(rows):
        cid = i + 1
        key = tuple(r.get(k, d) for k, d in zip(REQUEST_KEY, ("run-1", "pa", "1", "search", "")))
        p = pol[r["profile"]]
        _, max_att, final_st, retry_st, _, _, _, _, unc_st, _, blocked, final_err = p
        status = r.get("http_status")
        body = r.get("body")
        ok = status == 200 and body is not None and body.strip() != ""
        st = None if status == 200 else status
        counted = 0
        for j, o in enumerate(rows):
            okey = tuple(o.get(k, d) for k, d in zip(REQUEST_KEY, ("run-1", "pa", "1", "search", "")))
            if okey != key:
                continue
            if (o["attempt"], o["fetched_at"], j + 1) > (r["attempt"], r["fetched_at"], cid):
                continue
            ost = None if o.get("http_status") == 200 else o.get("http_status")
            if not (ost is not None and ost == unc_st):
                counted += 1
        if ok:
            out = "ok"
        elif st is not None and st in final_st:
            out = "not_found"
        elif st is not None and st in blocked:
            out = "blocked"
        elif r.get("error_kind") in final_err:
            out = "failed"
        elif retry_st and (st is None or st not in retry_st):
            out = "failed"
        elif counted >= max_att:
            out = "exhausted"
        else:
            out = "retry"
        labels[cid] = out
    return labels


def test_labels_match_plain_rules(spark):
    cap = make_captures(spark, ROWS)
    # repeated log rows are copies with the same capture_id; they count once
    cap = cap.unionByName(cap.limit(3))
    got = {r["capture_id"]: r["outcome"] for r in
           attempts.classify_attempts(cap, table_of(spark, "retry_policies", POLICIES)).collect()}
    assert got == brute_labels(ROWS, POLICIES)
    assert got[4] == "ok" and got[7] == "exhausted" and got[11] == "failed" and got[12] == "retry"


def test_first_usable_attempt_uses_fetch_time(spark):
    cap = make_captures(spark, ROWS)
    got = {r["entity_key"] + "/" + r["step"]: (r["capture_id"], r["usable"])
           for r in attempts.first_usable_attempt(cap).collect()}
    assert got["A/search"] == (4, True)
    # no usable attempt: the last one by attempt number
    assert got["B/search"] == (7, False)
    # the late-logged attempt 2 was fetched first
    assert got["G/search"] == (15, True)


def test_retry_backlog_waits(spark):
    cap = make_captures(spark, ROWS)
    got = {r["entity_key"]: r for r in
           attempts.retry_backlog(cap, table_of(spark, "retry_policies", POLICIES)).collect()}
    # only E's latest attempt is a retry; B is exhausted, A and G recovered
    assert set(got) == {"E"}
    start = dt.datetime(2026, 1, 5)
    # xb honours Retry-After: 7 s after the attempt
    assert got["E"]["due_at"].replace(tzinfo=None) == start + dt.timedelta(seconds=7)
    assert got["E"]["attempts"] == 1
