"""Shard merge order, snapshot reading, the progress stream and lookup joins, on made-up rows."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from charterbase.operators.joins import skew_safe_join
from charterbase.operators.lookups import lookup_entities
from charterbase.operators.ranking import global_rank
from charterbase.sources import shards, snapshots
from tests.conftest import table_of


def test_merge_order_matches_plain_sort(spark):
    rng = random.Random(7)
    lines = []
    for f, start in (("ms/data_ids_900_909.jsonl", 900), ("ms/data_ids_910_919.jsonl", 910),
                     ("ms/data_ids.jsonl", 0), ("ms/other_1_2.jsonl", 1)):
        for n in range(1, 9):
            bid = rng.choice([None, 5, 7, 7, 12, 900 + n])
            rec = {"FilingId": f"F{n}", "OfficersDirectors": [{"Name": "A", "Title": "B"}] * (n % 3)}
            if bid is not None:
                rec["BusinessId"] = bid
            lines.append((f, n, json.dumps(rec)))
    # invalid lines are skipped, and a repeated line is kept once per log row
    lines += [("ms/data_ids_900_909.jsonl", 20, ""), ("ms/data_ids_900_909.jsonl", 21, '{"BusinessId": 3'),
              ("ms/data_ids_900_909.jsonl", 22, "null"), ("ms/data_ids_900_909.jsonl", 23, "[1, 2]"),
              ("ms/data_ids_910_919.jsonl", 24, lines[3][2])]
    got = shards.merge_shards(table_of(spark, "shard_lines", lines)).orderBy("rank").collect()

    kept = []
    for f, n, text in lines:
        base = f.split("/")[-1]
        if not (base.startswith("data_ids_") and base.endswith(".jsonl")):
            continue
        try:
            rec = json.loads(text)
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        parts = base.split("_")
        start = int(parts[2]) if len(parts) > 2 and parts[2].isdigit() else 0
        kept.append((rec.get("BusinessId") or 0, start, text, f, n))
    kept.sort()
    assert [(r["file_name"], r["line_no"]) for r in got] == [(k[3], k[4]) for k in kept]
    assert [r["rank"] for r in got] == list(range(1, len(kept) + 1))


def test_global_rank_over_many_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(13)
    got = [(r["v"], r["rank"]) for r in global_rank(df, [F.col("v")]).collect()]
    assert sorted(got) == [(v, v + 1) for v in range(5000)]


def _gz(obj_text):
    return gzip.compress(obj_text.encode("utf-8"))


def test_snapshot_versions_and_changes(spark):
    # made-up daily objects; one holds truncated JSON and one is not gzip at all
    objs = [
        ("snapshots/PA/2026-01-05/7.json.gz", _gz(json.dumps({"Business Entity Details": {"Name": "A", "Status": "Active"}}))),
        ("snapshots/PA/2026-01-06/7.json.gz", _gz(json.dumps({"Business Entity Details": {"Name": "A", "Status": "Active"}}))),
        ("snapshots/PA/2026-01-09/7.json.gz", _gz(json.dumps({"Business Entity Details": {"Name": "A", "Status": "Dissolved"}}))),
        ("snapshots/PA/2026-01-10/7.json.gz", _gz('{"Business Entity Details": {"Name": "A"')),
        ("snapshots/OH/2026-01-05/8.json.gz", _gz(json.dumps({"business_name": "B", "status": "Active"}))),
        ("snapshots/OH/2026-01-07/8.json.gz", b"not gzip"),
    ]
    versions = snapshots.snapshot_versions(table_of(spark, "snapshot_objects", objs))
    got = sorted((r["state"], r["id"], str(r["snapshot_date"]), r["status"], r["version"]) for r in versions.collect())
    assert got == [("OH", 8, "2026-01-05", "Active", 1),
                   ("PA", 7, "2026-01-05", "Active", 1), ("PA", 7, "2026-01-06", "Active", 2),
                   ("PA", 7, "2026-01-09", "Dissolved", 3)]
    changes = snapshots.snapshot_changes(versions).collect()
    assert [(r["id"], str(r["previous_date"]), r["from_status"], r["to_status"]) for r in changes] == [
        (7, "2026-01-06", "Active", "Dissolved")]


def brute_progress(rows):
    out = {}
    for shard in {r[2] for r in rows}:
        mine = [r for r in rows if r[2] == shard]
        start, end = mine[0][3], mine[0][4]
        done = {r[0] for r in mine if r[5] in ("saved", "no_hit")}
        last = start - 1
        while last + 1 in done:
            last += 1
        out[shard] = (start, end, sum(r[5] == "saved" for r in mine), sum(r[5] == "no_page" for r in mine),
                      sum(r[5] == "no_hit" for r in mine), last)
    return out


def test_salted_join_equals_plain_join(spark):
    left = spark.range(0, 3000).select(
        F.col("id").alias("rid"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
            F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"))
    right = spark.range(0, 40).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
                                      F.col("id").alias("v")).unionByName(
        spark.createDataFrame([("hot", 99)], "key string, v long"))
    salted = skew_safe_join(left, right, ["key"], "left", threshold=100, buckets=8, salt_source="rid")
    plain = left.join(right, ["key"], "left")
    assert sorted(map(tuple, salted.select("rid", "key", "v").collect())) == \
        sorted(map(tuple, plain.select("rid", "key", "v").collect()))


def test_lookup_envelopes(spark):
    # made-up requests: padded state, unknown state, blank key, a key never captured
    t = dt.datetime(2026, 1, 5)
    req = table_of(spark, "lookup_requests", [
        (1, " pa ", "7", t), (2, "TX", "7", t), (3, "PA", "  ", t), (4, "Pa", "404", t), (5, "PA", None, t)])
    routes = spark.createDataFrame([("pa", "pa")], "state_lc string, profile string")
    answers = spark.createDataFrame([("pa", "7", "success", '{"a": 1}')],
                                    "profile string, entity_key string, status string, data string")
    got = {r["request_id"]: (r["status"], r["success"], r["data"]) for r in
           lookup_entities(req, routes, answers).collect()}
    assert got == {1: ("success", True, '{"a": 1}'), 2: ("unknown_state", False, None),
                   3: ("bad_input", False, None), 4: ("not_captured", False, None), 5: ("bad_input", False, None)}


def test_entity_objects_read_from_files(spark):
    root = tempfile.mkdtemp(prefix="objects-")
    # made-up stored objects in the snapshots/STATE/DAY/ID.json.gz layout
    for day, status in (("2026-01-05", "Active"), ("2026-01-08", "Revoked")):
        folder = os.path.join(root, "snapshots", "OH", day)
        os.makedirs(folder)
        with open(os.path.join(folder, "77.json.gz"), "wb") as fh:
            fh.write(_gz(json.dumps({"business_name": "C", "status": status})))
    objects = snapshots.read_entity_objects(spark, root)
    got = sorted((r["id"], str(r["snapshot_date"]), r["status"]) for r in
                 snapshots.snapshot_versions(objects).collect())
    assert got == [(77, "2026-01-05", "Active"), (77, "2026-01-08", "Revoked")]


def test_compact_sorted_writes_rank_order(spark):
    lines = [("ms/data_ids_1_3.jsonl", n, json.dumps({"BusinessId": b})) for n, b in ((1, 3), (2, 1), (3, 2))]
    lines += [("ms/data_ids_4_5.jsonl", 1, json.dumps({"BusinessId": 0})), ("ms/data_ids_4_5.jsonl", 2, "{bad")]
    ranked = shards.merge_shards(table_of(spark, "shard_lines", lines))
    out = os.path.join(tempfile.mkdtemp(prefix="merged-"), "merged")
    shards.compact_sorted(ranked, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    written = []
    for f in parts:
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            written += [json.loads(x)["BusinessId"] for x in fh if x.strip()]
    assert written == [0, 1, 2, 3]
