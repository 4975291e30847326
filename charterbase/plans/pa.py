"""Pennsylvania: JSON search and detail responses, handled entirely in Catalyst.

The detail response is a list of LABEL/VALUE entries.  ``pa_details`` pivots it
to fixed columns (the first entry with a label wins) and ``pa_officers`` splits
the Officers value into one row per officer block.  No Python stage runs here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.functions.text import WS, clean_value, trim_ws
from charterbase.plans.common import dedupe, first_value, pages_of

DETAIL_SCHEMA = "struct<DRAWER_DETAIL_LIST: array<struct<LABEL: string, VALUE: string>>>"

# Output column -> registry label, in output order.  'State Of Inc' is also
# looked up under the misspelt label the registry's own code searches for.
DETAIL_LABELS = [
    ("filing_date", "Initial Filing Date"),
    ("entity_type", "Filing Type"),
    ("entity_subtype", "Filing Subtype"),
    ("status", "Status"),
    ("formed_in", "Formed In"),
    ("address", "Principal Address"),
    ("citizenship", "Citizenship"),
    ("state_of_inc", "State Of Inc"),
    ("effective_date", "Effective Date"),
    ("entity_creation_date", "Entity Creation Date"),
    ("registered_office", "Registered Office"),
    ("owner", "Interested Individuals"),
]
STATE_OF_INC_LABELS = ("State Of Inc", "tate Of Inc")


def detail_lists(captures: DataFrame) -> DataFrame:
    """PA detail captures whose JSON body has a non-empty detail list."""
    pages = pages_of(captures, "pa", "detail")
    parsed = pages.select(
        "capture_id", "run_id", "entity_key", "ref", "fetched_at", "attempt",
        F.from_json("body", DETAIL_SCHEMA).alias("j"),
    )
    return parsed.filter(F.size(F.col("j.DRAWER_DETAIL_LIST")) > 0).select(
        "capture_id", "run_id", "entity_key", "ref", "fetched_at", "attempt",
        F.col("j.DRAWER_DETAIL_LIST").alias("entries"),
    )


def _value(entries, label):
    if label == "State Of Inc":
        v = F.get(F.filter(entries, lambda e: e["LABEL"].isin(*STATE_OF_INC_LABELS)), 0)["VALUE"]
    else:
        v = first_value(entries, label)
    return F.coalesce(clean_value(v, "pa"), F.lit(""))


def detail_columns_of(entries):
    """The twelve fixed columns of a detail list column."""
    return [_value(entries, label).alias(name) for name, label in DETAIL_LABELS]


def detail_columns(entries_col="entries"):
    return detail_columns_of(F.col(entries_col))


def pa_details(captures: DataFrame) -> DataFrame:
    """Fixed, renamed columns of each PA detail list; one row per capture_id."""
    d = detail_lists(captures)
    out = d.select("capture_id", "entity_key", "ref", *detail_columns())
    return dedupe(out, ["capture_id"])


# A blank line: a newline, then white space other than newlines, then a newline.
BLANK_LINE = "\\n(?:(?!\\n)" + WS + ")*\\n"


def officer_blocks(entries):
    officers = F.get(F.filter(entries, lambda e: e["LABEL"] == "Officers"), 0)
    value = F.translate(officers["VALUE"], "\r", "")
    blocks = F.filter(
        F.transform(F.split(F.coalesce(value, F.lit("")), BLANK_LINE), lambda b: trim_ws(b)),
        lambda b: b != "",
    )
    return officers, blocks


def pa_officers(captures: DataFrame) -> DataFrame:
    """One row per officer block: title (line 1), name (line 2), address (the rest)."""
    d = detail_lists(captures)
    officers, blocks = officer_blocks(F.col("entries"))
    d = d.select("capture_id", officers.isNull().alias("no_officers"), blocks.alias("blocks"))
    none = d.filter("no_officers").select(
        "capture_id", F.lit(0).alias("pos"), *[F.lit(None).cast("string").alias(c) for c in ("title", "name", "address")]
    )
    ex = d.filter(~F.col("no_officers")).select("capture_id", F.posexplode("blocks").alias("pos", "block"))
    lines = F.split(F.col("block"), "\\n")
    rest = F.slice(lines, 3, F.greatest(F.size(lines) - 2, F.lit(1)))
    some = ex.select(
        "capture_id", F.col("pos").cast("int").alias("pos"),
        trim_ws(F.get(lines, 0)).alias("title"),
        trim_ws(F.get(lines, 1)).alias("name"),
        F.when(F.size(lines) > 2, trim_ws(F.array_join(rest, " "))).alias("address"),
    )
    return dedupe(none.unionByName(some), ["capture_id", "pos"])
