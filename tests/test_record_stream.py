"""Records kept current by a stream: late pages, repeated rows and a restart, on pages made up for the test."""

from __future__ import annotations

import json

from charterbase import jobs
from tests.conftest import make_captures


def page(name):
    return f'<span class="fieldLabel">Name</span><span class="fieldData">{name}</span>' if name else "<p>nothing</p>"


def test_a_table_of_many_files_comes_in_few_batches(spark, tmp_path):
    log = [{"capture_id": i, "entity_key": str(i)} for i in range(12)]
    make_captures(spark, log).repartition(12, "capture_id").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/captures.parquet")
    sizes = []
    stream = jobs._stream_of_table(spark, str(tmp_path), "captures").writeStream.foreachBatch(
        lambda batch, _: sizes.append(batch.count())).option("checkpointLocation", f"{tmp_path}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()
    assert sum(sizes) == 12 and 2 <= len(sizes) <= 4
