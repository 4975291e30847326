"""Queries compared with SQL statements of the same results, run by DuckDB on the stored tables."""

from __future__ import annotations

import math

import pytest

from charterbase import jobs
from charterbase.operators import attempts, lookups
from charterbase.sources import progress, shards
from charterbase.operators import records
from tests.conftest import duck


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


CASES = [
    ("classify_attempts", attempts.ATTEMPT_OUTCOMES_SQL),
    ("route_by_state", lookups.ROUTED_REQUESTS_SQL),
    ("lookup_demand", lookups.TOP_REQUESTED_KEYS_SQL),
    ("read_progress", progress.CHECKPOINTS_SQL),
    ("distinct_completed", progress.DONE_IDS_SQL),
    ("ms_merge_shards", shards.MERGED_ORDER_SQL),
    ("latest_per_day", records.LATEST_DAILY_WRITES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_sql(spark, name, sql, scale):
    import os

    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected, cols = duck(sf_dir, sql)
    got = getattr(jobs, name)(spark, sf_dir)
    assert sorted(got.columns) == sorted(cols)
    got_rows = [r.asDict() for r in got.collect()]
    exp_rows = [dict(zip(cols, r)) for r in expected]
    assert _rows(got_rows, cols) == _rows(exp_rows, cols)


def test_odd_tables_match_sql(spark):
    import os

    odd = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")) \
        else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scales")
    for name, sql in CASES:
        expected, cols = duck(odd, sql)
        got = [r.asDict() for r in getattr(jobs, name)(spark, odd).collect()]
        assert _rows(got, cols) == _rows([dict(zip(cols, r)) for r in expected], cols), name
