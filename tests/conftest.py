"""Shared fixtures: one local session and the folder of stored test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from charterbase.session import build_session

    session = build_session(master="local[*]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.001")


@pytest.fixture(scope="session")
def data_dir_01():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.01")


def duck(sf_dir, sql, tables=("captures", "lookup_requests", "progress_lines", "shard_lines",
                               "registry_profiles", "retry_policies")):
    """Run ``sql`` in DuckDB with the stored tables registered as views; rows as tuples."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]



def make_captures(spark, rows):
    """A captures DataFrame from dicts; unspecified columns take plain defaults.

    ``fetched_at`` may be given as seconds after a fixed start time.  All bodies
    and keys built with this helper are made up for the tests.
    """
    import datetime as dt

    from charterbase.schemas import CAPTURES

    start = dt.datetime(2026, 1, 5, 0, 0, 0)
    out = []
    for i, r in enumerate(rows):
        d = {
            "capture_id": i + 1, "run_id": "run-1", "profile": "pa", "state": "PA", "entity_key": "1",
            "step": "search", "ref": "", "attempt": 1, "fetched_at": 0, "url": None, "http_status": 200,
            "error_kind": None, "retry_after_s": None, "body": None,
        }
        d.update(r)
        if isinstance(d["fetched_at"], (int, float)):
            d["fetched_at"] = start + dt.timedelta(seconds=d["fetched_at"])
        out.append(tuple(d[f.name] for f in CAPTURES.fields))
    return spark.createDataFrame(out, CAPTURES)


def table_of(spark, name, rows):
    """One of the stored tables' schemas filled with ``rows`` (tuples in column order)."""
    from charterbase.schemas import TABLES

    return spark.createDataFrame(rows, TABLES[name])
