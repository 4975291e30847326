"""The page-parsing pass: one Arrow-batched ``mapInArrow`` stage per page type.

A parser is a plain function ``body -> dict`` matching a declared Spark struct.
It runs on executors over Arrow record batches; a page whose parser raises gives
a row with a null ``page`` and the error text, so one bad page never fails the
job.  Only the columns named in ``keep`` and the body enter the Python stage;
callers filter to the profile and step first so Parquet pushdown and pruning
apply before any Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _arrow_type(spark_type):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(spark_type)


PAGES_AT_ONCE = 250  # a parsed page takes many times the memory of its text


def few_pages(batches):
    """The same rows in batches of at most ``PAGES_AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


# column of a table whose pages were parsed before (see ``plans.page_pass``)
PARSED = "parsed"


def parse_each(parsers: dict, kinds: list, texts: list, schema: StructType):
    """Each text through the parser of its kind: an Arrow struct with a member per parser, and the errors' texts.

    ``parsers`` maps a kind to a parser and its page schema; members are named after the parsers.
    """
    import pyarrow as pa

    pages = {function.__name__: [None] * len(texts) for function, _ in parsers.values()}
    errors = [None] * len(texts)
    for i, (kind, text) in enumerate(zip(kinds, texts)):
        if kind in parsers:
            parse = parsers[kind][0]
            try:
                pages[parse.__name__][i] = parse(text)
            except Exception as exc:
                errors[i] = f"{type(exc).__name__}: {exc}"[:500]
    found = [pa.array(pages[field.name], type=_arrow_type(field.dataType)) for field in schema]
    return pa.StructArray.from_arrays(found, fields=[pa.field(f.name, a.type) for f, a in zip(schema, found)]), errors


def map_pages(df: DataFrame, parse, page_schema: StructType, keep=("capture_id",),
              body: str = "body") -> DataFrame:
    """Apply ``parse`` to every body of ``df``; returns ``keep`` + ``page`` + ``error``.

    A table that holds parsed pages already gives the parser's results without a Python stage.
    """
    keep = list(keep)
    if PARSED in df.columns:
        return df.select(*keep, F.col(PARSED)[parse.__name__].alias("page"), F.col("parse_failure").alias("error"))
    out_schema = StructType(
        [df.schema[k] for k in keep]
        + [StructField("page", page_schema), StructField("error", StringType())]
    )

    def run(batches):
        import pyarrow as pa

        one = StructType([StructField(parse.__name__, page_schema)])
        for batch in few_pages(batches):
            bodies = batch.column(body).to_pylist()
            pages, errors = parse_each({"page": (parse, page_schema)}, ["page"] * len(bodies), bodies, one)
            arrays = [batch.column(k) for k in keep]
            arrays.append(pages.field(0))
            arrays.append(pa.array(errors, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["page", "error"])

    from charterbase.session import prepare

    prepare(df.sparkSession)
    return df.select(*keep, body).mapInArrow(run, out_schema)
