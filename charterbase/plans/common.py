"""Shared building blocks of the per-registry extraction jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charterbase.operators.pages import is_blank


def pages_of(captures: DataFrame, profile, step: str, non_blank: bool = True) -> DataFrame:
    """Status-200 captures of one profile (or several) and step; filters reach the scan."""
    profiles = [profile] if isinstance(profile, str) else list(profile)
    cond = F.col("profile").isin(*profiles) & (F.col("step") == step) & (F.col("http_status") == 200)
    if non_blank:
        cond = cond & ~is_blank("body")
    return captures.filter(cond)


def explode_rows(df: DataFrame, array_col, keep, fields) -> DataFrame:
    """One row per array element with a 0-based ``pos``; ``fields`` are struct members."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    exploded = df.select(*keep, F.posexplode(arr).alias("pos", "item"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"),
                           *[F.col(f"item.{f}").alias(f) for f in fields])


def map_last_wins(pairs: Column, key: str = "label", value: str = "value") -> Column:
    """Fold an ordered array of pair structs into a map; the last duplicate key wins.

    Keeps only the last occurrence of each key inside the expression, so the map
    never sees a duplicate and no session setting is involved.
    """
    indexed = F.transform(pairs, lambda x, i: F.struct(x[key].alias("k"), x[value].alias("v"), i.alias("i")))
    last = F.filter(
        indexed,
        lambda e: ~F.exists(indexed, lambda o: (o["k"] == e["k"]) & (o["i"] > e["i"])),
    )
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["k"], e["v"])))


def first_value(entries: Column, label: str, key: str = "LABEL", value: str = "VALUE") -> Column:
    """VALUE of the first entry whose LABEL equals ``label`` exactly, else null."""
    return F.get(F.filter(entries, lambda e: e[key] == F.lit(label)), 0)[value]


def dedupe(df: DataFrame, keys) -> DataFrame:
    """Drop copies of repeated log rows once rows are small (after extraction)."""
    return df.dropDuplicates(list(keys))
