"""JSON text helpers that need Python's order-preserving JSON decoder.

Spark's VARIANT type sorts object keys when it serialises, which would reorder
a registry's documents; these vectorised helpers keep member order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def compact_object(text):
    """Compact JSON text of ``text`` when it is a JSON object, else None."""
    import json

    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


@pandas_udf(StringType())
def compact_json_object(texts: pd.Series) -> pd.Series:
    """Arrow-batched: each JSON object re-serialised compactly, member order kept."""
    return texts.map(compact_object)
