"""Cross-state entity facts: name, status, type and formation date from every profile.

Each registry names these fields differently (``Legal name``, ``business_name``,
``Entity Name`` ...).  ``entity_facts`` maps every profile's detail extraction to
one narrow table keyed by capture_id, so jobs that compare or list entities
across states work on small rows, never on pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.functions.text import squash

FACT_COLUMNS = ["capture_id", "name", "status", "entity_type", "formed_text"]


def _label(pairs_df: DataFrame, label_col: str, value_col: str, wanted: dict) -> DataFrame:
    """Pivot long (capture_id, pos, label, value) rows to one column per wanted label; first label wins."""
    aggs = [F.min_by(F.col(value_col), F.when(F.col(label_col) == lbl, F.col("pos"))).alias(out)
            for out, lbl in wanted.items()]
    return pairs_df.groupBy("capture_id").agg(*aggs)


def _facts(df: DataFrame, name, status, entity_type, formed) -> DataFrame:
    def c(x):
        return F.lit(None).cast("string") if x is None else (F.col(x) if isinstance(x, str) else x)

    return df.select("capture_id", c(name).alias("name"), c(status).alias("status"),
                     c(entity_type).alias("entity_type"), c(formed).alias("formed_text"))


def entity_facts(captures: DataFrame) -> DataFrame:
    """(capture_id, name, status, entity_type, formed_text) of every parsed detail page, squashed."""
    from charterbase.plans import al, ca, co, de, fl, md, mo, ms, nc, ny, oh, pa, wy

    parts = [
        _facts(al.al_general(captures), "entity_name", "status", "entity_type", "formation_date"),
        _facts(_label(ca.ca_details(captures), "label", "value",
                      {"name": "Business Name", "status": "Status", "entity_type": "Entity Type",
                       "formed_text": "Initial Filing Date"}), "name", "status", "entity_type", "formed_text"),
        _facts(_label(co.co_sections(captures).filter(F.col("section") == "details"), "label", "value",
                      {"name": "Name", "status": "Status", "entity_type": "Form", "formed_text": "Formation date"}),
               "name", "status", "entity_type", "formed_text"),
        _facts(de.de_details(captures), "entity_name", None, "entity_type", "incorporation_date"),
        _facts(fl.fl_filing_info(captures), "name", "status", "type", "date_filed"),
        _facts(_label(md.md_general(captures).withColumn("text", F.array_join("lines", " ")), "label", "text",
                      {"name": "Business Name", "status": "Status", "entity_type": "Business Type",
                       "formed_text": "Date of Formation/ Registration"}),
               "name", "status", "entity_type", "formed_text"),
        _facts(mo.mo_bulk_general(captures), "names", "status", "type", "date_formed"),
        _facts(mo.mo_lookup_details(captures), "name", "status", "type", "date_formed"),
        _facts(ms.ms_detail_pages(captures).select(
            "capture_id",
            F.get(F.col("page.name_history"), 0)["name"].alias("name"),
            F.get(F.filter("page.business_info", lambda p: p["label"] == "Status"), -1)["value"].alias("status"),
            F.get(F.filter("page.business_info", lambda p: p["label"] == "Business Type"), -1)["value"].alias("t"),
            F.get(F.filter("page.business_info", lambda p: p["label"] == "Effective Date"), -1)["value"].alias("f"),
        ).dropDuplicates(["capture_id"]), "name", "status", "t", "f"),
        _facts(nc.nc_general(captures), "legal_name", "status", None, "date_formed"),
        _facts(ny.ny_documents(captures, "detail").dropDuplicates(["capture_id"]), F.get_json_object("doc", "$.entityName"),
               F.get_json_object("doc", "$.status"), F.get_json_object("doc", "$.entityType"),
               F.get_json_object("doc", "$.dateOfInitialDosFiling")),
        _facts(oh.oh_entity(captures), "business_name", "status", "filing_type", "original_filing_date"),
        _facts(pa.pa_details(captures), None, "status", "entity_type", "filing_date"),
        _facts(_label(wy.wy_general(captures), "label", "value",
                      {"name": "Name", "status": "Status", "formed_text": "Initial Filing"}),
               "name", "status", None, "formed_text"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("capture_id", *[squash(F.col(c)).alias(c) for c in FACT_COLUMNS[1:]]) \
        .dropDuplicates(["capture_id"])


def _usable_details(captures: DataFrame, usable: DataFrame | None = None) -> DataFrame:
    from charterbase.operators.pages import with_usability

    meta = with_usability(captures.filter(F.col("step") == "detail")) if usable is None else usable
    return meta.filter((F.col("step") == "detail") & F.col("usable")).select(
        "capture_id", "run_id", "profile", "state", "entity_key", "ref", "fetched_at")


def entity_directory(captures: DataFrame, hit_names: DataFrame | None = None,
                     usable: DataFrame | None = None) -> DataFrame:
    """One row per (state, entity_key) from its latest usable detail capture, also where no fact can be read from it.

    ``hit_names`` (detail_capture_id, hit_name) supplies names for registries
    whose detail page carries none (PA takes the name from the search hit).
    ``usable`` may pass in ``with_usability(captures)`` when the caller already
    holds it, so pages are classified once.
    """
    facts = entity_facts(captures)
    det = _usable_details(captures, usable).join(facts, "capture_id", "left")
    if hit_names is not None:
        det = det.join(hit_names.withColumnRenamed("detail_capture_id", "capture_id"), "capture_id", "left") \
            .withColumn("name", F.coalesce("name", squash(F.col("hit_name")))).drop("hit_name")
    latest = det.groupBy("state", "entity_key").agg(
        F.max(F.struct("fetched_at", "capture_id", "profile", "name", "status", "entity_type",
                       "formed_text")).alias("l"))
    return latest.select(
        "state", "entity_key", F.col("l.profile").alias("profile"), F.col("l.name").alias("name"),
        F.col("l.status").alias("status"), F.col("l.entity_type").alias("entity_type"),
        F.try_to_date(F.col("l.formed_text"), "M/d/yyyy").alias("formed_on"),
        F.col("l.capture_id").alias("source_capture_id"),
    )


def entity_status_changes(captures: DataFrame) -> DataFrame:
    """Entities whose status differs between their first and last usably captured run.

    A run's status comes from the first usable attempt of its detail page; runs
    are ordered by the earliest fetched_at of their detail captures.
    """
    from charterbase.operators.attempts import first_usable_attempt

    fua = first_usable_attempt(captures.filter(F.col("step") == "detail")).filter("usable")
    facts = entity_facts(captures).select("capture_id", "status")
    det = fua.join(facts, "capture_id", "inner")
    started = captures.filter(F.col("step") == "detail").groupBy("run_id", "profile", "entity_key").agg(
        F.min("fetched_at").alias("run_at"))
    runs = det.join(started, ["run_id", "profile", "entity_key"], "left").groupBy(
        "run_id", "profile", "entity_key").agg(F.min_by("status", "capture_id").alias("status"),
                                               F.min("run_at").alias("run_at"))
    per_key = runs.groupBy("profile", "entity_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("run_at", "run_id", "status")).alias("first"),
        F.max(F.struct("run_at", "run_id", "status")).alias("last"),
    )
    changed = per_key.filter((F.col("n") >= 2) & ~F.col("first.status").eqNullSafe(F.col("last.status")))
    return changed.select("profile", "entity_key", F.col("first.run_id").alias("first_run"),
                          F.col("last.run_id").alias("last_run"), F.col("first.status").alias("from_status"),
                          F.col("last.status").alias("to_status"))

