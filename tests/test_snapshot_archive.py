"""New records in the daily archive: replaced, added and untouched objects, all made up for the tests."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from charterbase.sources.sinks import write_objects
from charterbase.sources.snapshots import read_entity_objects, snapshot_versions
from tests.conftest import table_of

DAY = 86_400


def packed(value) -> bytes:
    return gzip.compress(json.dumps(value).encode())


def test_objects_stay_in_their_folder(spark, tmp_path):
    with pytest.raises(Exception, match="leaves its folder"):
        write_objects(table_of(spark, "snapshot_objects", [("../x", bytearray(b"1"))]), str(tmp_path / "archive"))
