"""Search results: JSON hits, matching a hit to the searched key, and name rules.

CA and PA answer a search with a ``rows`` object keyed by internal ID; the
members are unnested in document order (``from_json`` into a map keeps key
order).  Matching and name cleaning are plain string expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charterbase.functions.text import trim_ws
from charterbase.plans.common import dedupe, pages_of

ROWS_SCHEMA = "struct<rows: map<string, struct<ID: string, RECORD_NUM: string, TITLE: array<string>>>>"

HIT_COLUMNS = ["capture_id", "profile", "entity_key", "pos", "id", "record_num", "title"]


def json_search_hits(captures: DataFrame, profiles=("ca", "pa")) -> DataFrame:
    """One hit per member of ``rows``, in document order; nothing deduplicated."""
    pages = pages_of(captures, list(profiles), "search", non_blank=False)
    parsed = pages.select(
        "capture_id", "profile", "entity_key", "run_id", "ref",
        F.from_json("body", ROWS_SCHEMA).alias("j"),
    ).filter(F.col("j.rows").isNotNull())
    ex = parsed.select(
        "capture_id", "profile", "entity_key",
        F.posexplode(F.map_values("j.rows")).alias("pos", "hit"),
    )
    out = ex.select(
        "capture_id", "profile", "entity_key", F.col("pos").cast("int").alias("pos"),
        F.col("hit.ID").alias("id"), F.col("hit.RECORD_NUM").alias("record_num"),
        F.coalesce(F.col("hit.TITLE"), F.array().cast("array<string>")).alias("title"),
    )
    return dedupe(out, ["capture_id", "pos"])


def _digits_equal(a: Column, b: Column) -> Column:
    a, b = trim_ws(a), trim_ws(b)

    def norm(x):
        return F.regexp_replace(x, "^0+(?=[0-9])", "")

    return F.coalesce(a.rlike("^[0-9]+$") & b.rlike("^[0-9]+$") & (norm(a) == norm(b)), F.lit(False))


def match_hits_numeric(hits: DataFrame) -> DataFrame:
    """PA: keep hits with a real ID whose record number equals the key as an integer."""
    pa = hits.filter(F.col("profile") == "pa")
    cond = (
        F.col("id").isNotNull() & (F.col("id") != "") & (F.col("id") != "0")
        & _digits_equal(F.col("record_num"), F.col("entity_key"))
    )
    return pa.filter(cond).select(*HIT_COLUMNS)


def first_parenthesised(c: Column) -> Column:
    """Text inside the first pair of parentheses, else null (CA rule)."""
    pattern = "\\((.*?)\\)"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def match_hits_title(hits: DataFrame) -> DataFrame:
    """CA: keep hits whose first parenthesised title text equals the key exactly."""
    ca = hits.filter(F.col("profile") == "ca")
    num = first_parenthesised(F.get(F.col("title"), 0))
    return ca.filter(F.coalesce(num == F.col("entity_key"), F.lit(False))).select(*HIT_COLUMNS)


def ca_name(c: Column) -> Column:
    """CA: drop every parenthesised group and one leading double quote, then trim."""
    return trim_ws(F.regexp_replace(c, '\\([^)]*\\)|^"', ""))


def pa_name(c: Column) -> Column:
    """PA: keep what precedes the first '(' and trim."""
    return trim_ws(F.substring_index(c, "(", 1))


def pa_entity_number(c: Column) -> Column:
    """PA: the first parenthesised run of digits, else ""."""
    return F.coalesce(F.regexp_extract(c, "\\(([0-9]+)\\)", 1), F.lit(""))


def ca_entity_number(c: Column) -> Column:
    return first_parenthesised(c)


FORMER = "Former Name:"


def pa_title_parts(title: Column):
    """(first part, former name) of a PA title joined with spaces."""
    joined = trim_ws(F.array_join(title, " "))
    has = F.contains(joined, F.lit(FORMER))
    first = F.when(has, trim_ws(F.substring_index(joined, FORMER, 1))).otherwise(joined)
    former = F.when(has, trim_ws(F.substring_index(joined, FORMER, -1))).otherwise(F.lit(""))
    return first, former


def split_former_names(hits: DataFrame) -> DataFrame:
    """PA hits: current name, former name and entity number from the title."""
    pa = hits.filter(F.col("profile") == "pa")
    first, former = pa_title_parts(F.col("title"))
    return pa.select(
        "capture_id", "pos", pa_name(first).alias("name"), former.alias("former_name"),
        pa_entity_number(first).alias("entity_number"),
    )


def normalize_names(hits: DataFrame) -> DataFrame:
    """Hit names: CA without parenthesised groups, PA before the first parenthesis."""
    first, _ = pa_title_parts(F.col("title"))
    name = F.when(F.col("profile") == "ca", ca_name(F.get(F.col("title"), 0))).otherwise(pa_name(first))
    return hits.select("capture_id", "pos", name.alias("name"))


def extract_entity_numbers(hits: DataFrame) -> DataFrame:
    """Entity number of each hit: CA any first parenthesised text, PA digits only."""
    first, _ = pa_title_parts(F.col("title"))
    num = F.when(F.col("profile") == "ca", ca_entity_number(F.get(F.col("title"), 0))).otherwise(
        pa_entity_number(first)
    )
    return hits.select("capture_id", "pos", num.alias("entity_number"))


def ms_search_hits(captures: DataFrame) -> DataFrame:
    """MS: the body's ``d`` member is JSON text; its Table[0].FilingId is the hit."""
    pages = pages_of(captures, "ms", "search", non_blank=False)
    inner = F.when(F.try_parse_json("body").isNotNull(), F.get_json_object("body", "$.d"))
    fid = F.when(F.try_parse_json(inner).isNotNull(), F.get_json_object(inner, "$.Table[0].FilingId"))
    out = pages.select(
        "capture_id", "entity_key", F.when(fid != "", fid).alias("filing_id")
    )
    return dedupe(out, ["capture_id"])
