"""Decoding of stored bytes that Spark SQL has no built-in function for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType


def gunzip_text_value(data):
    """UTF-8 text of one gzip member, or None when the bytes are not valid gzip or UTF-8."""
    import gzip
    import zlib

    if data is None:
        return None
    try:
        return gzip.decompress(bytes(data)).decode("utf-8")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


@pandas_udf(StringType())
def _gunzip_text(blobs: pd.Series) -> pd.Series:
    return blobs.map(gunzip_text_value)


def gunzip_text(c) -> Column:
    """Arrow-batched gunzip of a binary column to text; bad input gives null, never an error."""
    return _gunzip_text(F.col(c) if isinstance(c, str) else c)


@pandas_udf(BinaryType())
def _gzip_text(texts: pd.Series) -> pd.Series:
    import gzip

    # without a time stamp equal texts give equal bytes, so a task that runs again writes the same object
    return texts.map(lambda text: None if text is None else gzip.compress(text.encode("utf-8"), mtime=0))


def gzip_text(c) -> Column:
    """Arrow-batched gzip of a text column; null for null."""
    return _gzip_text(F.col(c) if isinstance(c, str) else c)


def json_object(text) -> Column:
    """VARIANT of ``text`` when it parses as a JSON object, else null."""
    v = F.try_parse_json(F.col(text) if isinstance(text, str) else text)
    return F.when(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), v)
