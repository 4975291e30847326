"""One parsing pass for the pages of all registries.

``parsed_captures`` reads the attempt log once and sends every page through one Python stage, which picks the parser by
profile and step.  The result keeps the log's columns and adds what the parser found, in one struct with a member for
each parser.  Every extraction job takes such a table in place of the log and then reads its own member, so a job that
needs many page types parses each page once.  JSON and XML responses keep their text, which Spark reads by itself.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from charterbase.functions.arrow import PARSED, few_pages, parse_each
from charterbase.operators.pages import CLASSIFIED_PROFILES, PAGE_CLASS, is_blank, page_class_of
from charterbase.plans import al, co, de, fl, md, mo, ms, nc, wy
from charterbase.schemas import CAPTURES, PROFILES
from charterbase.session import prepare, scratch_path
from charterbase.sources.tables import read_captures, signature

PARSERS = {
    ("al", "detail"): (al.parse_al_detail, al.PAGE),
    ("co", "detail"): (co.parse_co_detail, co.SECTIONS_PAGE),
    ("co", "history"): (co.parse_co_history, co.HISTORY_PAGE),
    ("de", "search"): (de.parse_de_search, de.SEARCH_PAGE),
    ("de", "detail"): (de.parse_de_detail, de.DETAIL_PAGE),
    ("fl", "detail"): (fl.parse_fl_detail, fl.PAGE),
    ("md", "detail"): (md.parse_md_detail, md.DETAIL_PAGE),
    ("md", "property"): (md.parse_md_property, md.PROPERTY_PAGE),
    ("mo_bulk", "detail"): (mo.parse_mo_bulk, mo.BULK_PAGE),
    ("mo_lookup", "search"): (mo.parse_mo_lookup_search, mo.SEARCH_PAGE),
    ("mo_lookup", "detail"): (mo.parse_mo_lookup_detail, mo.LOOKUP_PAGE),
    ("mo_lookup", "addresses"): (mo.parse_mo_lookup_addresses, mo.ADDRESS_PAGE),
    ("ms", "detail"): (ms.parse_ms_detail, ms.PAGE),
    ("nc", "search"): (nc.parse_nc_search, nc.SEARCH_PAGE),
    ("nc", "detail"): (nc.parse_nc_detail, nc.PAGE),
    ("wy", "search"): (wy.parse_wy_search, wy.SEARCH_PAGE),
    ("wy", "detail"): (wy.parse_wy_detail, wy.PAGE),
}
# what the body of a parsed page becomes: readers only ask whether it was blank
READ = "(parsed)"


def parse_pages(captures: DataFrame) -> DataFrame:
    """``captures`` with ``parsed``, ``parse_failure`` and ``page_class``, from one Python stage.

    Only responses with status 200 are parsed.  A page whose parser raises has a null member and the error's text.
    """
    prepare(captures.sparkSession)
    step = F.col("step")
    # links on search pages are completed with the address of their site
    text = (F.when((step == "search") & F.col("profile").isin("nc", "mo_lookup"), mo.body_with_site())
            .when((step == "search") & (F.col("profile") == "wy"), wy.body_with_site()).otherwise(F.col("body")))
    schema = StructType([StructField(f.__name__, page) for f, page in PARSERS.values()])
    added = StructType([StructField(PARSED, schema), StructField("parse_failure", StringType()),
                        StructField(PAGE_CLASS, StringType())])
    keep = CAPTURES.fieldNames()

    def run(batches):
        import pyarrow as pa

        for batch in few_pages(batches):
            columns = {name: batch.column(name).to_pylist() for name in ("profile", "step", "http_status", "text", "body")}
            kinds = [(p, s) if status == 200 else None
                     for p, s, status in zip(columns["profile"], columns["step"], columns["http_status"])]
            pages, errors = parse_each(PARSERS, kinds, columns["text"], schema)
            classes = []
            for i, (kind, body) in enumerate(zip(kinds, columns["body"])):
                if kind is None or kind[0] not in CLASSIFIED_PROFILES:
                    classes.append(None)
                    continue
                known = None
                if kind in PARSERS and (body or "").strip():
                    known = pages.field(PARSERS[kind][0].__name__).field(PAGE_CLASS)[i].as_py()
                classes.append(known or page_class_of(kind[0], body))
            bodies = [READ if kind in PARSERS and (body or "").strip() else body for kind, body in zip(kinds, columns["body"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bodies, pa.string()) if name == "body" else batch.column(name) for name in keep]
                + [pages, pa.array(errors, pa.string()), pa.array(classes, pa.string())], names=[*keep, *added.fieldNames()])

    return captures.select(*keep, text.alias("text")).mapInArrow(run, StructType([*CAPTURES.fields, *added.fields]))


_PARSED: dict = {}
_LOCK = threading.Lock()


def parsed_captures(spark: SparkSession, root: str, profiles=PROFILES, log: str = "captures") -> DataFrame:
    """The log's rows of ``profiles`` after one parsing pass, stored once for each version of the input.

    Jobs read the stored result many times, each time only the members that they need; nothing is shuffled to write it.
    """
    wanted = frozenset(profiles)
    key = (id(spark.sparkContext._jsc), log, signature(spark, f"{root.rstrip('/')}/{log}.parquet"))
    with _LOCK:
        path = next((p for (known, have), p in _PARSED.items() if known == key and wanted <= have), None)
        if path is None:
            path = scratch_path(spark, f"parsed-{log}")
            rows = read_captures(spark, root, log=log)
            parse_pages(rows.filter(F.col("profile").isin(*sorted(wanted)))).write.parquet(path)
            _PARSED[(key, wanted)] = path
    return spark.read.parquet(path).filter(F.col("profile").isin(*sorted(wanted)))


def failed_pages(parsed: DataFrame) -> DataFrame:
    """Pages whose parser raised an error: capture_id, profile, step, parse_failure."""
    return parsed.filter(F.col("parse_failure").isNotNull() & ~is_blank("body")).select(
        "capture_id", "profile", "step", "parse_failure").dropDuplicates(["capture_id"])
