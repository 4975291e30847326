"""Properties of the text and range helpers, partition-count independence, and plan shapes."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from charterbase import jobs
from charterbase.functions.text import squash, trim_ws
from charterbase.operators import ranges

# white space the registries' pages carry: tabs, CR, LF, no-break and other Unicode spaces
SPACES = " \t\r\n\x0b\x0c\xa0 　\x85"
TEXT = st.text(alphabet=st.sampled_from(list(SPACES) + list("ab’é")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_squash_and_trim_equal_python_split(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: (r["s"], r["t"]) for r in df.select("i", squash("v").alias("s"), trim_ws("v").alias("t")).collect()}
    assert got == {i: (" ".join(v.split()), v.strip()) for i, v in enumerate(values)}


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10**12), st.integers(0, 500), st.integers(1, 60))
def test_shards_cover_a_range_exactly_once(spark, start, total, n):
    last = start + total - 1
    table = ranges.shard_table(spark, start, last, n).orderBy("shard").collect()
    ids = []
    for r in table:
        assert r["size"] == r["shard_end"] - r["shard_start"] + 1 > 0
        ids.extend(range(r["shard_start"], r["shard_end"] + 1))
    assert ids == list(range(start, last + 1))
    sizes = [r["size"] for r in table]
    assert not sizes or max(sizes) - min(sizes) <= 1
    assert sizes == sorted(sizes, reverse=True)


def _data(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("name", ["classify_attempts", "first_usable_attempt", "pa_backfill", "ms_merge_shards",
                                  "lookup_demand", "entity_directory", "assemble_records", "officer_directory"])
def test_results_do_not_depend_on_partition_count(spark, name):
    def rows():
        df = getattr(jobs, name)(spark, _data())
        return sorted(map(repr, df.select(F.to_json(F.struct(*df.columns))).collect()))

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == seven


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODE = re.compile(r"MapInArrow|MapInPandas|ArrowEvalPython|BatchEvalPython")


@pytest.mark.parametrize("name", ["pa_details", "pa_officers", "oh_entity", "oh_filings", "ca_details",
                                  "json_search_hits", "match_hits_numeric", "ms_search_hits", "project_paths",
                                  "classify_attempts", "read_progress", "lookup_demand", "route_by_state"])
def test_json_xml_and_log_jobs_stay_in_the_jvm(spark, name):
    assert not PYTHON_NODE.search(_plan(getattr(jobs, name)(spark, _data())))


@pytest.mark.parametrize("name", ["al_general", "fl_officers", "nc_general", "wy_general", "de_details",
                                  "md_general", "ms_officers", "mo_bulk_general"])
def test_html_jobs_parse_each_page_once(spark, name):
    assert len(PYTHON_NODE.findall(_plan(getattr(jobs, name)(spark, _data())))) == 1


@pytest.mark.parametrize("name", ["ms_merge_shards", "lookup_demand", "snapshot_versions", "progress_marks",
                                  "entity_status_changes", "resume_backfill"])
def test_no_single_partition_window_or_exchange(spark, name):
    plan = _plan(getattr(jobs, name)(spark, _data()))
    assert "SinglePartition" not in plan
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan)
