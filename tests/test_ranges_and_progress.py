"""ID ranges, contiguous shards and checkpoint files, against plain Python versions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from charterbase.operators import ranges
from charterbase.sources import progress
from tests.conftest import table_of

PROFILES = [
    ("CO", "backfill", "co", 20_000_000_000, 20_100_000_000, True),
    ("PA", "backfill", "pa", 1_400_000_000, 1_500_000_000, False),
    ("MD", "backfill", "md", 600_000_000, 700_000_000, True),
    ("PA", "lookup", "pa", None, None, None),
]


def brute_shards(start, last, n):
    ids = list(range(start, last + 1))
    q, r = divmod(len(ids), n)
    out, pos = [], 0
    for i in range(n):
        size = q + (1 if i < r else 0)
        if size:
            out.append((i, ids[pos], ids[pos + size - 1], size))
        pos += size
    return out


@pytest.mark.parametrize("start,last,n", [(10, 109, 7), (0, 4, 10), (5, 5, 3), (100, 99, 4), (1, 1000, 1)])
def test_shard_table_matches_plain_split(spark, start, last, n):
    got = [tuple(r) for r in ranges.shard_table(spark, start, last, n).orderBy("shard").collect()]
    assert got == brute_shards(start, last, n)


@pytest.mark.parametrize("start,last,n", [(10, 109, 7), (3, 40, 40), (0, 99, 8)])
def test_shard_columns_agree_with_shard_table(spark, start, last, n):
    total = last - start + 1
    shard, first, end = ranges.shard_columns(F.col("id"), start, total, n)
    got = {(r["id"], r["s"], r["a"], r["b"]) for r in
           spark.range(start, last + 1).select("id", shard.alias("s"), first.alias("a"), end.alias("b")).collect()}
    want = set()
    for i, a, b, _ in brute_shards(start, last, n):
        want |= {(x, i, a, b) for x in range(a, b + 1)}
    assert got == want


def test_id_range_end_rule_and_key_format(spark):
    prof = table_of(spark, "registry_profiles", PROFILES)
    co = ranges.id_range(spark, prof, "CO", 20_000_000_005, 20_000_000_007).collect()
    assert [r["id"] for r in co] == [20_000_000_005, 20_000_000_006, 20_000_000_007]
    pa = ranges.id_range(spark, prof, "pa", 7, 9).collect()
    assert [(r["state"], r["entity_key"]) for r in pa] == [("PA", "7"), ("PA", "8")]
    md = ranges.id_range(spark, prof, "MD", 12, 12).collect()
    assert md[0]["entity_key"] == "D000000012"


def test_expand_ranges_in_small_chunks(spark):
    df = spark.createDataFrame([("a", 1, 10), ("b", 5, 5), ("c", 9, 3)], "k string, lo long, hi long")
    got = sorted((r["k"], r["id"]) for r in ranges.expand_ranges(df, "lo", "hi", chunk=3).collect())
    assert got == [("a", i) for i in range(1, 11)] + [("b", 5)]


def test_expand_ranges_spreads_a_long_range(spark):
    df = spark.createDataFrame([(0, 79_999)], "lo long, hi long")
    tasks = ranges.expand_ranges(df, "lo", "hi", chunk=10_000).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and {r["count"] for r in tasks} == {10_000}


# Made-up checkpoint files, dirty on purpose: padding, non-digits, truncated and
# quoted JSON, repeated and blank ledger lines, a copied log row.
LINES = [
    ("co/progress_100_199.txt", 1, " 150\n"),
    ("co/progress_200_299.txt", 1, "abc"),
    ("oh/progress_1_50.txt", 1, "\t17 "),
    ("oh/progress_51_99.txt", 1, ""),
    ("ms/progress_300_309.json", 1, '{"last_id": 304}'),
    ("ms/progress_310_319.json", 1, '{"last_id": "312"}'),
    ("ms/progress_320_329.json", 1, '{"last_id": 3'),
    ("mo/progress_400_405.txt", 1, "400"),
    ("mo/progress_400_405.txt", 2, " 402 "),
    ("mo/progress_400_405.txt", 3, ""),
    ("mo/progress_400_405.txt", 4, "402"),
    ("mo/progress_400_405.txt", 5, "x1"),
    ("mo/progress_406_409.txt", 1, "407"),
]


def test_read_progress_layouts(spark):
    lines = table_of(spark, "progress_lines", LINES + LINES[:2])
    got = {(r["file_name"], r["kind"], r["id"]) for r in progress.read_progress(lines).collect()}
    assert got == {
        ("co/progress_100_199.txt", "last", 150),
        ("co/progress_200_299.txt", "last", None),
        ("oh/progress_1_50.txt", "next", 17),
        ("oh/progress_51_99.txt", "next", 1),
        ("ms/progress_300_309.json", "last", 304),
        ("ms/progress_310_319.json", "last", 309),
        ("ms/progress_320_329.json", "last", 319),
        ("mo/progress_400_405.txt", "done", 400),
        ("mo/progress_400_405.txt", "done", 402),
        ("mo/progress_406_409.txt", "done", 407),
    }


def test_distinct_completed_counts_lines(spark):
    lines = table_of(spark, "progress_lines", LINES)
    got = {(r["state"], r["id"], r["n_lines"]) for r in progress.distinct_completed(lines).collect()}
    assert got == {("MO", 400, 1), ("MO", 402, 2), ("MO", 407, 1)}


def test_resume_backfill_lists_what_is_left(spark):
    lines = table_of(spark, "progress_lines", LINES)
    got = {}
    for r in progress.resume_backfill(lines).collect():
        got.setdefault(r["shard_start"], set()).add(r["id"])
    assert got[100] == set(range(151, 200))
    assert got[200] == set(range(200, 300))
    assert got[1] == set(range(17, 51))
    assert got[51] == set(range(51, 100))
    assert got[300] == set(range(305, 310))
    assert got[310] == set(range(310, 320))
    assert got[400] == {401, 403, 404, 405}
    assert got[406] == {406, 408, 409}


def test_ledger_json_is_what_the_backfill_writes(spark):
    # the MS checkpoint layout round-trips through the reader
    text = json.dumps({"last_id": 123456789012})
    lines = table_of(spark, "progress_lines", [("ms/progress_123456789000_123456789099.json", 1, text)])
    row = progress.read_progress(lines).collect()[0]
    assert (row["shard_start"], row["shard_end"], row["id"]) == (123456789000, 123456789099, 123456789012)


def test_resume_ids_agrees_with_resume_backfill(spark):
    lines = table_of(spark, "progress_lines", LINES)
    # every ID of every checkpointed shard, plus IDs no checkpoint covers
    spans = progress.read_progress(lines).select("state", "shard_start", "shard_end").distinct()
    ids = ranges.expand_ranges(spans, "shard_start", "shard_end").select("state", "id").unionByName(
        spark.createDataFrame([("CO", 5_000), ("mo", 399)], "state string, id long"))
    got = {(r["state"], r["shard_start"], r["id"]) for r in progress.resume_ids(ids, progress.read_progress(lines),
                                                                                  bucket=16).collect()}
    want = {(r["state"], r["shard_start"], r["id"]) for r in progress.resume_backfill(lines).collect()}
    assert got == want | {("CO", None, 5_000), ("MO", None, 399)}


def test_read_jsonl_shards_numbers_lines(spark):
    import os
    import tempfile

    from charterbase.sources import shards

    folder = tempfile.mkdtemp(prefix="shards-")
    os.makedirs(os.path.join(folder, "ms"))
    # made-up shard files: one long enough to be read in several splits
    big = [json.dumps({"BusinessId": i, "FilingId": f"F{i}"}) for i in range(3000)]
    with open(os.path.join(folder, "ms", "data_ids_0_2999.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(big) + "\n")
    with open(os.path.join(folder, "ms", "data_ids_5_6.jsonl"), "w", encoding="utf-8") as fh:
        fh.write('{"BusinessId": 5}\n\n{"BusinessId": 6\n')
    with open(os.path.join(folder, "ms", "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a shard\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = {(r["file_name"], r["line_no"]): r["line"] for r in shards.read_jsonl_shards(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("ms/data_ids_0_2999.jsonl", i + 1): t for i, t in enumerate(big)}
    want.update({("ms/data_ids_5_6.jsonl", 1): '{"BusinessId": 5}', ("ms/data_ids_5_6.jsonl", 2): "",
                 ("ms/data_ids_5_6.jsonl", 3): '{"BusinessId": 6'})
    assert got == want
