"""A declared extraction spec run over any captured HTML page, for adding a registry.

A spec is a list of items, each naming what to pull from a page:

``{"name": ..., "kind": "field", "select": SEL, "text": MODE}``
    the first element matching SEL; one row with its text.
``{"name": ..., "kind": "pairs", "label": SEL, "value": SEL, "text": MODE}``
    every label element, paired with the next value element in document order.
``{"name": ..., "kind": "grid", "table": SEL, "text": MODE, "ragged": "drop" | "truncate"}``
    the first matching table: header-row cells are keys, each later row gives
    one row per cell; rows of the wrong width are dropped or truncated.
``{"name": ..., "kind": "list", "item": SEL, "text": MODE}``
    every matching element, one row each.

SEL is a dict of ``tag``, ``cls`` and ``id`` (all optional).  MODE is one of the
registries' text rules: ``trim``, ``tight``, ``squash`` or ``join`` (with
``sep``).  All items of a page come out of one parse, in one Arrow-batched pass,
as long rows: capture_id, item, pos, key, value.  A page whose parse fails gives
one row with the error instead of failing the job.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from charterbase.functions.arrow import map_pages
from charterbase.functions.html import parse_html, row_cells, table_rows

ROW = StructType([
    StructField("item", StringType()), StructField("pos", IntegerType()),
    StructField("key", StringType()), StructField("value", StringType()),
])
PAGE = StructType([StructField("rows", ArrayType(ROW))])


def _text(node, item):
    mode = item.get("text", "trim")
    if node is None:
        return None
    if mode == "tight":
        return node.tight()
    if mode == "squash":
        return node.squashed()
    if mode == "join":
        return node.joined(item.get("sep", " "))
    return node.trimmed()


def _find_all(root, sel):
    return root.find_all(tag=sel.get("tag"), cls=sel.get("cls"), id=sel.get("id"))


def _matches(node, sel):
    return ((sel.get("tag") is None or node.tag == sel["tag"])
            and (sel.get("cls") is None or sel["cls"] in node.classes)
            and (sel.get("id") is None or node.attrs.get("id") == sel["id"]))


def run_spec(spec, body):
    """All rows the spec yields for one page body."""
    root = parse_html(body)
    rows = []
    for item in spec:
        name, kind = item["name"], item["kind"]
        if kind == "field":
            found = _find_all(root, item["select"])
            rows.append({"item": name, "pos": 0, "key": None, "value": _text(found[0], item) if found else None})
        elif kind == "list":
            for i, node in enumerate(_find_all(root, item["item"])):
                rows.append({"item": name, "pos": i, "key": None, "value": _text(node, item)})
        elif kind == "pairs":
            order = list(root.iter())
            index = {id(n): i for i, n in enumerate(order)}
            values = [n for n in order if _matches(n, item["value"])]
            for i, label in enumerate(n for n in order if _matches(n, item["label"])):
                after = next((v for v in values if index[id(v)] > index[id(label)]), None)
                rows.append({"item": name, "pos": i, "key": _text(label, item),
                             "value": _text(after, item) if after is not None else ""})
        elif kind == "grid":
            tables = _find_all(root, item["table"])
            if not tables:
                continue
            trs = table_rows(tables[0])
            if not trs:
                continue
            headers = [_text(c, item) for c in row_cells(trs[0])]
            for r, tr in enumerate(trs[1:]):
                cells = [_text(c, item) for c in row_cells(tr)]
                if len(cells) != len(headers) and item.get("ragged", "drop") == "drop":
                    continue
                for h, v in zip(headers, cells):
                    rows.append({"item": name, "pos": r, "key": h, "value": v})
        else:
            raise ValueError(f"unknown spec kind: {kind}")
    return {"rows": rows}


def extract_pages(pages: DataFrame, spec) -> DataFrame:
    """Run ``spec`` over every page body: capture_id, item, pos, key, value, error."""
    spec = [dict(item) for item in spec]

    def parse(body):
        return run_spec(spec, body)

    out = map_pages(pages, parse, PAGE, keep=("capture_id",))
    ok = out.filter(F.col("error").isNull()).select(
        "capture_id", F.explode("page.rows").alias("r"), "error").select(
        "capture_id", "r.item", "r.pos", "r.key", "r.value", "error")
    bad = out.filter(F.col("error").isNotNull()).select(
        "capture_id", F.lit(None).cast("string").alias("item"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"), "error")
    return ok.unionByName(bad)


def register_extract_udtf(spark, name: str = "extract_page") -> None:
    """Register ``name(body, spec_json)`` as a SQL table function running a spec over one page.

    For SQL users: ``SELECT c.capture_id, e.* FROM captures c,
    LATERAL extract_page(c.body, '<spec as JSON>') e`` gives the rows
    :func:`extract_pages` gives, with the same error rule.  A table function is
    called row by row; DataFrame pipelines should use :func:`extract_pages`,
    which parses pages in Arrow batches.
    """
    from pyspark.sql.functions import udtf

    from charterbase.session import ship_package

    @udtf(returnType="item string, pos int, key string, value string, error string")
    class ExtractPage:
        def __init__(self):
            self._specs = {}

        def eval(self, body, spec_json):
            try:
                spec = self._specs.get(spec_json)
                if spec is None:
                    spec = self._specs.setdefault(spec_json, json.loads(spec_json))
                rows = run_spec(spec, body)["rows"]
            except Exception as exc:
                yield None, None, None, None, f"{type(exc).__name__}: {exc}"[:500]
                return
            for r in rows:
                yield r["item"], r["pos"], r["key"], r["value"], None

    ship_package(spark)
    spark.udtf.register(name, ExtractPage)


# A spec for Wyoming filing pages, written as a new registry would be added.
WY_FILING_SPEC = [
    {"name": "general", "kind": "pairs", "label": {"cls": "fieldLabel"}, "value": {"cls": "fieldData"},
     "text": "squash"},
    {"name": "history", "kind": "list", "item": {"cls": "fhRef"}, "text": "tight"},
    {"name": "history_dates", "kind": "list", "item": {"tag": "div", "cls": "fhDate"}, "text": "squash"},
    {"name": "parties", "kind": "list", "item": {"tag": "li", "cls": "rowRegular"}, "text": "squash"},
]
