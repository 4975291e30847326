"""New York: JSON entity documents with an optional assumed-name history, in Catalyst.

The documents are passed through; a usable body is one that parses as a JSON
object, and it is re-serialised compactly with its member order kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charterbase.functions.jsontext import compact_json_object
from charterbase.plans.common import pages_of


def json_object_text(body: Column) -> Column:
    """Compact JSON text of a body that parses as a JSON object, else null.

    The cheap JVM test runs first, so only real objects reach the Python helper.
    """
    v = F.try_parse_json(body)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), compact_json_object(body))


def ny_documents(captures: DataFrame, step: str) -> DataFrame:
    pages = pages_of(captures, "ny", step)
    return pages.select(
        "capture_id", "run_id", "entity_key", "fetched_at", "attempt",
        json_object_text(F.col("body")).alias("doc"),
    ).filter(F.col("doc").isNotNull())
