"""People across registries: officers, directors, members and parties named on detail pages.

Six registries list the people behind an entity, each in its own shape (AL role
tables, FL officer blocks, MS officer rows, NC company officials, PA officer
blocks, WY parties).  ``party_rows`` brings them to one shape, taken from each
entity's latest usable detail page; ``officer_directory`` groups them by a
normalised name to show who serves many entities, and in which states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charterbase.functions.text import squash

PARTY_COLUMNS = ["capture_id", "role", "name", "address"]


def name_key(name: Column) -> Column:
    """Upper-cased name with punctuation dropped and white space collapsed, for grouping spellings."""
    letters = F.regexp_replace(F.upper(name), "[.,'’\"]", "")
    return squash(letters)


def party_rows(captures: DataFrame) -> DataFrame:
    """Every named person or organisation on a detail page: capture_id, profile, role, name, address."""
    from charterbase.plans import al, fl, ms, nc, pa, wy

    parts = [
        ("al", al.al_parties(captures).filter(~F.col("parse_error")).select(
            "capture_id", "role", "name", F.col("street_address").alias("address"))),
        ("fl", fl.fl_officers(captures).select("capture_id", F.col("title").alias("role"), "name", "address")),
        ("ms", ms.ms_officers(captures).select("capture_id", F.col("title").alias("role"), "name",
                                               F.lit(None).cast("string").alias("address"))),
        ("nc", nc.nc_officials(captures).select("capture_id", F.col("title").alias("role"), "name", "address")),
        ("pa", pa.pa_officers(captures).select("capture_id", F.col("title").alias("role"), "name", "address")),
        ("wy", wy.wy_parties(captures).select("capture_id", "role", F.col("organization").alias("name"),
                                              "address")),
    ]
    out = None
    for profile, df in parts:
        df = df.select(*PARTY_COLUMNS).withColumn("profile", F.lit(profile))
        out = df if out is None else out.unionByName(df)
    return out


def latest_details(captures: DataFrame, steps=("detail",)) -> DataFrame:
    """Per (profile, entity_key, step), the usable capture of its latest run: capture_id, state.

    ``steps`` names the page types wanted (CO keeps its filings on a history page).
    """
    from charterbase.operators.attempts import first_usable_attempt

    fua = first_usable_attempt(captures.filter(F.col("step").isin(*steps))).filter("usable")
    when = captures.select("capture_id", "state", "fetched_at").dropDuplicates(["capture_id"])
    picked = fua.join(when, "capture_id").groupBy("profile", "entity_key", "step").agg(
        F.max(F.struct("fetched_at", "capture_id", "state")).alias("d"))
    return picked.select("profile", "entity_key", "step", F.col("d.capture_id").alias("capture_id"),
                         F.col("d.state").alias("state"))


def officer_directory(parties: DataFrame, details: DataFrame) -> DataFrame:
    """One row per normalised name: how many entities and states it serves, and in which roles.

    ``parties`` is :func:`party_rows` output, ``details`` :func:`latest_details`
    output; only parties of an entity's latest usable page count.  Columns:
    name_key, name (the first spelling in sort order), n_entities, n_states,
    states and roles (sorted distinct arrays).  The grouping aggregates partially
    on the map side, so a registered agent named by a third of all entities costs
    one partial row per task before the shuffle; the distinct-state and role sets
    are bounded by the number of states and of role titles.
    """
    rows = parties.join(details.select("capture_id", "state", "entity_key"), "capture_id", "inner")
    rows = rows.withColumn("name_key", name_key(F.col("name"))).filter(F.col("name_key") != "")
    role = F.nullif(squash(F.col("role")), F.lit(""))
    agg = rows.groupBy("name_key").agg(
        F.min(squash(F.col("name"))).alias("name"),
        F.count_distinct("state", "entity_key").alias("n_entities"),
        F.count_distinct("state").alias("n_states"),
        F.array_sort(F.collect_set("state")).alias("states"),
        F.array_sort(F.collect_set(role)).alias("roles"),
    )
    return agg.select("name_key", "name", "n_entities", "n_states", "states", "roles")
