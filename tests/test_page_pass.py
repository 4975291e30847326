"""The single parsing pass gives every job the same pages as its own pass, and each page is parsed once."""

from __future__ import annotations

import re
import resource

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from charterbase import jobs
from charterbase.functions.arrow import few_pages, map_pages
from charterbase.plans import co, de, fl, mo
from charterbase.plans.page_pass import failed_pages, parse_pages, parsed_captures
from charterbase.operators.pages import classify_pages, with_usability
from charterbase.operators.records import link_search_hits
from charterbase.sources.tables import read_captures
from tests.conftest import make_captures


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", [co.co_sections, de.de_details, de.de_search_hits, fl.fl_officers, mo.mo_bulk_tables,
                                 mo.mo_lookup_details, link_search_hits, classify_pages, with_usability])
def test_same_results_as_a_pass_of_its_own(spark, data_dir_01, job):
    assert rows(job(parsed_captures(spark, data_dir_01))) == rows(job(read_captures(spark, data_dir_01)))


@pytest.mark.parametrize("name", ["registry_lookups", "assemble_records", "entity_directory", "clean_columns", "first_hit"])
def test_pages_are_not_parsed_again(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("MapInArrow|MapInPandas", plan)


def test_one_stage_and_no_shuffle(spark, data_dir):
    plan = parse_pages(read_captures(spark, data_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan and plan.count("FileScan") == 1


def test_pages_that_cannot_be_parsed_keep_the_error(spark):
    # a search page without an address has no site to complete its links with
    log = make_captures(spark, [{"profile": "nc", "step": "search", "body": "<p>x</p>"}, {"profile": "nc", "http_status": 500}])
    [failed] = failed_pages(parse_pages(log)).collect()
    assert failed.capture_id == 1 and "Error" in failed.parse_failure


def test_memory_of_a_task_does_not_grow_with_its_pages(spark):
    # the made-up parser gives much text for a short page, and the memory that its process has taken so far
    def parse(body):
        return {"words": [f"{body} {i}" for i in range(3000)], "taken": resource.getrusage(resource.RUSAGE_SELF).ru_maxrss}

    schema = StructType([StructField("words", ArrayType(StringType())), StructField("taken", LongType())])
    pages = spark.range(0, 6000, 1, 1).select("id", F.col("id").cast("string").alias("body"))
    first, last = map_pages(pages, parse, schema, keep=("id",)).agg(F.min("page.taken"), F.max("page.taken")).first()
    assert last - first < 400_000  # KB


def test_parsed_pages_leave_in_small_batches():
    batch = pa.RecordBatch.from_pydict({"id": range(1001)})
    parts = list(few_pages([batch]))
    assert max(p.num_rows for p in parts) <= 250 and pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
