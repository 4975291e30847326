"""Streams over tables stored as folders, UTC days, cleaned Ohio text and ledgers without a valid line."""

from __future__ import annotations

from conftest import make_captures, table_of
from pyspark.sql import functions as F

from charterbase import jobs
from charterbase.functions.text import clean_value, utc_day
from charterbase.sources.progress import resume_backfill


def test_ingest_stream_reads_a_folder_like_a_file(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/captures.parquet").repartition(4).write.parquet(str(tmp_path / "captures.parquet"))
    found = [sorted(r.capture_id for r in jobs.stream_ingest(spark, p).select("capture_id").collect())
             for p in (data_dir, str(tmp_path))]
    assert found[0] and found[0] == found[1]


def test_utc_day_ignores_the_session_time_zone(spark):
    df = make_captures(spark, [{"fetched_at": 3600}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = df.select(utc_day(F.col("fetched_at")).cast("string")).first()[0]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(utc_day(F.col("fetched_at")).cast("string")).first()[0] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ohio_text_is_squashed(spark):
    assert spark.range(1).select(clean_value(F.lit(" a \r  b "), "oh")).first()[0] == "a b"


def test_blank_ledger_leaves_its_whole_shard(spark):
    lines = table_of(spark, "progress_lines", [("mo/progress_5_9.txt", 1, ""), ("mo/progress_10_12.txt", 1, "11")])
    assert sorted(r.id for r in resume_backfill(lines).collect()) == [5, 6, 7, 8, 9, 10, 12]
