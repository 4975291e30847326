"""Backfills: for a range of candidate IDs, the outcome of every candidate and its record.

A backfill in the registries' own tooling loops over IDs, fetches a search page,
picks the hit, fetches the detail and appends the record.  Here the pages are
already captured, so a backfill is a set of joins: candidates (``spark.range``)
left-joined to the per-key choice of captures, which is itself an aggregation
over capture metadata.  Page bodies only meet the parsers on the map side;
everything that shuffles is small.

Some take ``candidates`` (state, id, entity_key) in place of a range.

Each ``*_backfill`` returns the outcome table; given an output folder it also
writes the records and then the progress, in that order, so a stop between the
two redoes at most the unrecorded IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charterbase.operators.hits import json_search_hits, match_hits_numeric, pa_entity_number, pa_name, pa_title_parts
from charterbase.operators.pages import is_blank
from charterbase.operators.ranges import backfill_profile, id_range, key_number, shard_columns, shard_table
from charterbase.plans import co, de, md, mo, ms, ny, oh, pa, wy
from charterbase.plans.common import map_last_wins
from charterbase.sources import sinks


# --- shared pieces -------------------------------------------------------------

def earliest(df: DataFrame, keys, ok: Column, extra=()) -> DataFrame:
    """Per key, the earliest attempt (fetched_at, capture_id) satisfying ``ok``.

    ``extra`` columns of that attempt ride along through ``min_by``, so they may
    hold maps; the aggregate is partial on the map side, so a hot key is cheap.
    """
    order = F.when(ok, F.struct("fetched_at", "capture_id"))
    aggs = [F.min(order).alias("u")]
    if extra:
        aggs.append(F.min_by(F.struct(*extra), order).alias("x"))
    agg = df.groupBy(*keys).agg(*aggs).filter(F.col("u").isNotNull())
    return agg.select(*keys, F.col("u.fetched_at").alias("fetched_at"), F.col("u.capture_id").alias("capture_id"),
                      *[F.col(f"x.{c}").alias(c) for c in extra])


def status_ok(df: DataFrame) -> Column:
    return (F.col("http_status") == 200) & ~is_blank("body")


def settled(outcomes: DataFrame) -> DataFrame:
    """The outcomes written once, so that records, progress and result come from one computation."""
    return sinks.stored(outcomes, "outcomes")


def of_profile(captures: DataFrame, profile: str) -> DataFrame:
    return captures.filter(F.col("profile") == profile)


def captured_span(captures: DataFrame, profiles: DataFrame, state: str):
    """(first, last) numeric key captured for a state's backfill inside its registry range.

    The default range of a backfill: the part of the registry's key space that
    was actually captured.  Returns (None, None) when nothing was.
    """
    p = backfill_profile(profiles, state)
    last = p["id_end"] if p["end_inclusive"] else p["id_end"] - 1
    num = key_number(F.col("entity_key"))
    row = (
        of_profile(captures, p["profile"]).select(num.alias("n"))
        .filter(F.col("n").between(p["id_start"], last))
        .agg(F.min("n").alias("a"), F.max("n").alias("b")).first()
    )
    return row["a"], row["b"]


def captured_spans(captures: DataFrame, profiles: DataFrame) -> dict:
    """{state: (first, last, end_inclusive)} of every backfill state, in one aggregate over the log.

    The same span as :func:`captured_span`, for all states at once: captures are
    joined to the (bounded, broadcast) backfill profiles and reduced to one
    min/max row per state, so only a handful of rows reach the driver.
    """
    from charterbase.operators.joins import SIDE_TABLE_ROWS, bounded_broadcast

    bf = profiles.filter(F.col("family") == "backfill").select(
        F.upper("state").alias("state"), "profile", "id_start", "id_end", "end_inclusive")
    last = F.when(F.col("end_inclusive"), F.col("id_end")).otherwise(F.col("id_end") - 1)
    num = captures.select("profile", key_number(F.col("entity_key")).alias("n"))
    joined = num.join(bounded_broadcast(bf, SIDE_TABLE_ROWS), "profile").filter(
        F.col("n").between(F.col("id_start"), last))
    rows = joined.groupBy("state").agg(F.min("n").alias("a"), F.max("n").alias("b"),
                                       F.first("end_inclusive").alias("inc")).collect()
    return {r["state"]: (r["a"], r["b"], bool(r["inc"])) for r in rows}


def default_range(captures: DataFrame, profiles: DataFrame, state: str):
    """(start, end) in the state's own convention (end included or not) over the captured span."""
    a, b = captured_span(captures, profiles, state)
    if a is None:
        return 0, -1
    inclusive = bool(backfill_profile(profiles, state)["end_inclusive"])
    return a, (b if inclusive else b + 1)


def unbroken_mark(outcomes: DataFrame, finished: Column, start: int, last: int, kind: str = "last") -> DataFrame:
    """Resume point after the unbroken run of finished IDs from ``start``.

    ``last``: the largest ID such that every ID from ``start`` to it finished
    (``start - 1`` when the first did not).  ``next``: that plus one.
    """
    agg = outcomes.agg(F.min(F.when(~finished, F.col("id"))).alias("gap"))
    mark = F.coalesce(F.col("gap") - 1, F.lit(last))
    if kind == "next":
        mark = mark + 1
    return agg.select(F.lit(start).cast("long").alias("shard_start"), F.lit(last).cast("long").alias("shard_end"),
                      F.lit(kind).alias("kind"), mark.cast("long").alias("id"))


def _record_json(*fields) -> Column:
    return F.to_json(F.struct(*fields))


def _record_frame(saved: DataFrame, state: str, record: Column) -> DataFrame:
    return saved.select(F.lit(state).alias("state"), F.col("id"), record.alias("record"))


# --- Pennsylvania --------------------------------------------------------------

def pa_backfill(spark: SparkSession, captures: DataFrame, profiles: DataFrame, start: int, end: int,
                out_root: str | None = None, run_date: str | None = None) -> DataFrame:
    """PA: search, the first matching hit with a non-empty detail list, the detail record."""
    cand = id_range(spark, profiles, "PA", start, end)
    cap = of_profile(captures, "pa")
    parses = F.try_parse_json("body").isNotNull()
    search = earliest(cap.filter(F.col("step") == "search"), ["entity_key"], status_ok(cap) & parses)
    detail = earliest(cap.filter(F.col("step") == "detail"), ["entity_key", "ref"], status_ok(cap) & parses)
    lists = pa.detail_lists(cap).select("capture_id", "entries").dropDuplicates(["capture_id"])
    detail = detail.join(lists, "capture_id", "inner")
    hits = match_hits_numeric(json_search_hits(cap, ("pa",)))
    hits = hits.join(search.select("capture_id"), "capture_id", "left_semi")
    taken = hits.join(detail.select("entity_key", F.col("ref").alias("id"), F.col("capture_id").alias("detail_id"),
                                    "entries"), ["entity_key", "id"], "inner")
    first = taken.groupBy("entity_key").agg(F.min(F.struct("pos", "id", "title", "detail_id", "entries")).alias("t"))
    out = cand.join(search.select("entity_key", F.lit(True).alias("has_search")), "entity_key", "left").join(
        first, "entity_key", "left")
    outcome = F.when(F.col("t").isNotNull(), "saved").when(F.col("has_search"), "no_hit").otherwise("no_page")
    out = out.withColumn("outcome", outcome)
    if out_root is not None:
        out = settled(out)
        saved = out.filter(F.col("outcome") == "saved")
        t_first, t_former = pa_title_parts(F.col("t.title"))
        details = F.struct(
            pa_name(t_first).alias("Name"), t_former.alias("Former Name"),
            pa_entity_number(t_first).alias("Entity Number"),
            *[c.alias(label) for c, label in zip(pa.detail_columns("t.entries"), PA_RECORD_LABELS)],
        )
        officers = pa_officer_array(F.col("t.entries"))
        record = _record_json(details.alias("Business Entity Details"), officers.alias("Officers"),
                              F.concat(F.lit(PA_DETAIL_URL), F.col("t.id")).alias("page_url"))
        _write_snapshot_and_progress(spark, _record_frame(saved, "PA", record), out, out_root, run_date,
                                     start, end - 1, "next")
    return out.select("entity_key", "outcome")


# Output labels of the PA record, in the order of pa.DETAIL_LABELS.
PA_RECORD_LABELS = ["Filing Date", "Entity Type", "Entity Subtype", "Status", "Formed In", "Address",
                    "Citizenship", "State Of Inc", "Effective Date", "Entity Creation Date",
                    "Registered Office", "Owner"]
# Detail address of a PA record, completed by the hit's internal ID.
PA_DETAIL_URL = "api/FilingDetail/business/"


def pa_officer_array(entries: Column) -> Column:
    officers, blocks = pa.officer_blocks(entries)
    from charterbase.functions.text import trim_ws

    def one(b):
        lines = F.split(b, "\\n")
        rest = F.slice(lines, 3, F.greatest(F.size(lines) - 2, F.lit(1)))
        return F.struct(trim_ws(F.get(lines, 0)).alias("Title"), trim_ws(F.get(lines, 1)).alias("Name"),
                        F.when(F.size(lines) > 2, trim_ws(F.array_join(rest, " "))).alias("Address"))

    return F.when(officers.isNull(), F.array(F.struct(
        F.lit("").alias("Title"), F.lit("").alias("Name"), F.lit("").alias("Address")))).otherwise(
        F.transform(blocks, one))


def _write_snapshot_and_progress(spark, records, outcomes, out_root, run_date, start, last, kind):
    run_date = run_date or str(spark.range(1).select(F.current_date()).first()[0])
    sinks.write_snapshot(records, out_root, run_date)
    finished = F.col("outcome").isin("saved", "no_hit")
    ids = outcomes.select(key_number(F.col("entity_key")).alias("id"), "outcome")
    mark = unbroken_mark(ids, finished, start, last, kind)
    sinks.write_progress(mark, f"{out_root}/progress")


# --- New York ------------------------------------------------------------------

def ny_backfill(spark, captures, profiles, start, end, out_root=None, run_date=None) -> DataFrame:
    """NY: the entity document, with the assumed-name history when it was captured."""
    cand = id_range(spark, profiles, "NY", start, end)
    keys = ["entity_key"]
    det = earliest(ny.ny_documents(captures, "detail"), keys, F.lit(True), extra=("doc",))
    asn = earliest(ny.ny_documents(captures, "assumed_names"), keys, F.lit(True), extra=("doc",))
    out = cand.join(det.select("entity_key", F.col("doc").alias("info")), "entity_key", "left").join(
        asn.select("entity_key", F.col("doc").alias("names")), "entity_key", "left")
    out = out.withColumn("outcome", F.when(F.col("info").isNotNull(), "saved").otherwise("no_page")).withColumn(
        "has_assumed_names", F.col("names").isNotNull())
    if out_root is not None:
        out = settled(out)
        saved = out.filter(F.col("outcome") == "saved")
        record = F.concat(F.lit('{"entity_information":'), F.col("info"), F.lit(',"entity_assumed_name_history":'),
                          F.coalesce(F.col("names"), F.lit("null")), F.lit("}"))
        _write_snapshot_and_progress(spark, _record_frame(saved, "NY", record), out, out_root, run_date,
                                     start, end - 1, "next")
    return out.select("entity_key", "outcome", "has_assumed_names")


def ny_records(captures: DataFrame) -> DataFrame:
    """One record per (run_id, entity_key) with a usable entity document."""
    keys = ["run_id", "entity_key"]
    det = earliest(ny.ny_documents(captures, "detail"), keys, F.lit(True), extra=("doc",))
    asn = earliest(ny.ny_documents(captures, "assumed_names"), keys, F.lit(True), extra=("doc",))
    return det.select(*keys, F.col("doc").alias("entity_information")).join(
        asn.select(*keys, F.col("doc").alias("entity_assumed_name_history")), keys, "left")


# --- Ohio ----------------------------------------------------------------------

def oh_backfill(spark, captures, profiles, start, end, out_root=None, run_date=None, candidates=None) -> DataFrame:
    """OH: flat records from the detail JSON, with a next-ID checkpoint."""
    cand = id_range(spark, profiles, "OH", start, end) if candidates is None else candidates
    parsed = oh.oh_parsed(captures).filter("valid")
    used = earliest(parsed, ["entity_key"], F.lit(True))
    rows = parsed.select("capture_id", "listing", "url", *[n for n, _ in oh.ENTITY_FIELDS]).dropDuplicates(["capture_id"])
    used = used.join(rows, "capture_id", "inner")
    out = cand.join(used, "entity_key", "left").withColumn(
        "outcome", F.when(F.col("capture_id").isNotNull(), "saved").otherwise("no_page"))
    listing = F.from_json("listing", oh.LISTING_SCHEMA)
    out = out.withColumn("n_filings", F.when(F.col("outcome") == "saved",
                                             F.coalesce(F.size(listing), F.lit(0))).cast("int"))
    if out_root is not None:
        out = settled(out)
        saved = out.filter(F.col("outcome") == "saved")
        filings = F.transform(F.coalesce(listing, F.array()), lambda f: F.struct(
            f["tran_code_desc"].alias("filing_type"), f["effect_date"].alias("date_of_filing"),
            f["processing_id"].alias("document_id")))
        record = F.to_json(F.struct(*[F.col(n) for n, _ in oh.ENTITY_FIELDS], filings.alias("filings"),
                                    oh.oh_url("entity_key").alias("url")), {"ignoreNullFields": "false"})
        _write_snapshot_and_progress(spark, _record_frame(saved, "OH", record), out, out_root, run_date,
                                     start, end - 1, "next")
    return out.select("entity_key", "outcome", "n_filings")


# --- Colorado ------------------------------------------------------------------

def co_backfill(spark, captures, profiles, start, end, out_root=None, candidates=None) -> DataFrame:
    """CO: both pages per ID; saved when the detail page yields a details pair."""
    cand = id_range(spark, profiles, "CO", start, end) if candidates is None else candidates
    cap = of_profile(captures, "co")
    used = earliest(cap, ["entity_key", "step"], status_ok(cap))
    det = used.filter(F.col("step") == "detail").select("entity_key", F.col("capture_id").alias("detail_id"))
    his = used.filter(F.col("step") == "history").select("entity_key", F.col("capture_id").alias("history_id"))
    sections = co.co_section_pages(cap).select(F.col("capture_id").alias("detail_id"), F.col("page.pairs").alias("pairs"))
    history = co.co_history_pages(cap).select(F.col("capture_id").alias("history_id"), F.col("page.rows").alias("rows"))
    out = cand.join(det, "entity_key", "left").join(his, "entity_key", "left")
    out = out.join(sections.dropDuplicates(["detail_id"]), "detail_id", "left").join(
        history.dropDuplicates(["history_id"]), "history_id", "left")
    n_details = F.size(F.filter(F.coalesce("pairs", F.array()), lambda p: p["section"] == "details"))
    both = F.col("detail_id").isNotNull() & F.col("history_id").isNotNull()
    out = out.withColumn("outcome", F.when(both & (n_details > 0), "saved").when(both, "empty").otherwise("no_page"))
    out = out.withColumn("n_history", F.when(F.col("outcome") == "saved",
                                             F.coalesce(F.size("rows"), F.lit(0))).cast("int"))
    if out_root is not None:
        out = settled(out)
        saved = out.filter(F.col("outcome") == "saved")
        record = co_record(F.col("pairs"), F.col("rows"))
        sinks.write_jsonl(saved.select(F.col("id").alias("ID"), record.alias("r")).select("ID", "r.*"),
                          f"{out_root}/records")
        ids = out.select("id", "outcome")
        mark = unbroken_mark(ids, F.col("outcome").isin("saved", "empty"), start, end, "last")
        sinks.write_progress(mark, f"{out_root}/progress")
    return out.select("entity_key", "outcome", "n_history")


def co_record(pairs: Column, rows: Column) -> Column:
    def section(name):
        return map_last_wins(F.filter(F.coalesce(pairs, F.array()), lambda p: p["section"] == name))

    agent = F.filter(F.coalesce(pairs, F.array()), lambda p: p["section"] == "registered_agent")
    return F.struct(section("details").alias("Details"),
                    F.when(F.size(agent) > 0, map_last_wins(agent)).alias("Registered Agent"),
                    F.coalesce(rows, F.array()).alias("History and Documents"))


def co_records(captures: DataFrame) -> DataFrame:
    """One record per (run_id, entity_key) where both pages were usably captured."""
    cap = of_profile(captures, "co")
    used = earliest(cap, ["run_id", "entity_key", "step"], status_ok(cap))
    det = used.filter(F.col("step") == "detail").select("run_id", "entity_key", F.col("capture_id").alias("detail_id"))
    his = used.filter(F.col("step") == "history").select("run_id", "entity_key", F.col("capture_id").alias("history_id"))
    sections = co.co_section_pages(cap).select(F.col("capture_id").alias("detail_id"), F.col("page.pairs").alias("pairs"))
    history = co.co_history_pages(cap).select(F.col("capture_id").alias("history_id"), F.col("page.rows").alias("rows"))
    out = det.join(his, ["run_id", "entity_key"], "inner")
    out = out.join(sections.dropDuplicates(["detail_id"]), "detail_id", "left").join(
        history.dropDuplicates(["history_id"]), "history_id", "left")
    pairs = F.coalesce(F.col("pairs"), F.array())
    agent = F.filter(pairs, lambda p: p["section"] == "registered_agent")
    return out.select(
        "run_id", "entity_key",
        map_last_wins(F.filter(pairs, lambda p: p["section"] == "details")).alias("details"),
        F.when(F.size(agent) > 0, map_last_wins(agent)).alias("registered_agent"),
        F.coalesce(F.col("rows"), F.array().cast("array<map<string,string>>")).alias("history"),
    )


# --- Delaware ------------------------------------------------------------------

def de_backfill(spark, captures, profiles, start, end, run_date=None, out_root=None) -> DataFrame:
    """DE: every hit of the search page followed to its detail page."""
    cand = id_range(spark, profiles, "DE", start, end)
    cap = of_profile(captures, "de")
    sp = de.de_search_pages(cap)
    dp = de.de_detail_pages(cap)
    content = F.col("page.page_class") == "content"
    s_used = earliest(sp, ["entity_key"], content, extra=("page",))
    s_challenge = sp.groupBy("entity_key").agg(F.min(F.col("page.page_class") == "challenge").alias("s_all_ch"))
    d_used = earliest(dp, ["entity_key", "ref"], content, extra=("page",))
    d_challenge = dp.groupBy("entity_key", "ref").agg(F.min(F.col("page.page_class") == "challenge").alias("d_all_ch"))
    hits = s_used.select("entity_key", F.explode_outer("page.hits").alias("h"))
    hits = hits.select("entity_key", F.col("h.ref").alias("ref"), F.col("h").isNotNull().alias("is_hit"))
    out = cand.join(s_used.select("entity_key", F.lit(True).alias("has_search")), "entity_key", "left")
    out = out.join(hits, "entity_key", "left").join(s_challenge, "entity_key", "left")
    out = out.withColumn("ref", F.when(F.col("is_hit"), F.coalesce("ref", F.lit(""))).otherwise(F.lit("")))
    out = out.join(d_used.select("entity_key", "ref", F.col("page").alias("detail")), ["entity_key", "ref"], "left")
    out = out.join(d_challenge, ["entity_key", "ref"], "left")
    outcome = (
        F.when(F.col("has_search").isNull(), F.when(F.col("s_all_ch"), "challenge").otherwise("no_page"))
        .when(~F.coalesce(F.col("is_hit"), F.lit(False)), "no_hit")
        .when(F.col("detail").isNotNull(), "saved")
        .when(F.col("d_all_ch"), "challenge")
        .otherwise("no_page")
    )
    out = out.withColumn("outcome", outcome)
    if out_root is not None:
        out = settled(out)
        saved = out.filter(F.col("outcome") == "saved")
        record = de_record(F.col("detail"))
        sinks.write_daily_jsonl(saved.select(record.alias("r")).select("r.*"), f"{out_root}/records", "delaware",
                                run_date or str(spark.range(1).select(F.current_date()).first()[0]))
    return out.select("entity_key", "ref", "outcome").dropDuplicates(["entity_key", "ref"])


DE_GENERAL_LABELS = ["File Number", "Entity Name", "Incorporation Date/Formation Date", "Entity Kind",
                     "Entity Type", "Residency", "State"]
DE_AGENT_LABELS = ["Name", "Address", "City", "County", "State", "Postal Code", "Phone"]
# The registry's entity search page, the provenance of every DE record.
DE_PAGE_URL = "eCorp/EntitySearch/NameSearch.aspx"


def de_record(detail: Column) -> Column:
    cols = de.DETAIL_COLUMNS
    general = F.struct(*[detail[c].alias(label) for c, label in zip(cols[:7], DE_GENERAL_LABELS)])
    agent = F.struct(*[detail[c].alias(label) for c, label in zip(cols[7:], DE_AGENT_LABELS)])
    return F.struct(general.alias("General Information"), agent.alias("Registered Agent Information"),
                    F.lit(DE_PAGE_URL).alias("page_url"))


# --- Maryland ------------------------------------------------------------------

def md_backfill(spark, captures, out_root=None) -> DataFrame:
    """MD: entity page and property page per key; a failure of either writes nothing."""
    cap = of_profile(captures, "md")
    keys = cap.select("entity_key").distinct()
    used = earliest(cap, ["entity_key", "step"], status_ok(cap))
    det = used.filter(F.col("step") == "detail").select("entity_key", F.col("capture_id").alias("detail_id"))
    prop = used.filter(F.col("step") == "property").select("entity_key", F.col("capture_id").alias("property_id"))
    dp = md.md_detail_pages(cap).select(F.col("capture_id").alias("detail_id"), F.col("page").alias("d")).dropDuplicates(["detail_id"])
    pp = md.md_property_pages(cap).select(F.col("capture_id").alias("property_id"), F.col("page").alias("p")).dropDuplicates(["property_id"])
    out = keys.join(det, "entity_key", "left").join(prop, "entity_key", "left")
    out = out.join(dp, "detail_id", "left").join(pp, "property_id", "left")
    saved = F.col("detail_id").isNotNull() & F.col("property_id").isNotNull()
    out = out.withColumn("outcome", F.when(saved, "saved").otherwise("no_page"))
    out = out.withColumn("n_filings", F.when(saved, F.size("d.filing_history")).cast("int")).withColumn(
        "has_assessments", F.when(saved, F.col("p.has_assessments")))
    if out_root is not None:
        out = settled(out)
        rec = out.filter(saved).select(
            F.col("entity_key").alias("Business ID"),
            md_general_map(F.col("d.general")).alias("General Information"),
            F.col("d.filing_history").alias("Filing History"),
            F.col("p.annual_reports").alias("Annual Report/Personal Property Tax Filings"),
            F.col("p.assessments").alias("Personal Property Assessments Summary"),
        )
        sinks.write_jsonl(rec, f"{out_root}/records")
    return out.select("entity_key", "outcome", "n_filings", "has_assessments")


def md_general_map(items: Column) -> Column:
    """Label -> lines, the last duplicate label winning."""
    return map_last_wins(items, "label", "lines")


def md_records(captures: DataFrame) -> DataFrame:
    cap = of_profile(captures, "md")
    used = earliest(cap, ["run_id", "entity_key", "step"], status_ok(cap))
    det = used.filter(F.col("step") == "detail").select("run_id", "entity_key", F.col("capture_id").alias("detail_id"))
    prop = used.filter(F.col("step") == "property").select("run_id", "entity_key", F.col("capture_id").alias("property_id"))
    dp = md.md_detail_pages(cap).select(F.col("capture_id").alias("detail_id"), F.col("page").alias("d")).dropDuplicates(["detail_id"])
    pp = md.md_property_pages(cap).select(F.col("capture_id").alias("property_id"), F.col("page").alias("p")).dropDuplicates(["property_id"])
    out = det.join(prop, ["run_id", "entity_key"], "inner").join(dp, "detail_id", "left").join(pp, "property_id", "left")
    empty = F.array().cast("array<map<string,string>>")
    return out.select(
        "run_id", "entity_key", md_general_map(F.coalesce(F.col("d.general"), F.array())).alias("general"),
        F.coalesce(F.col("d.filing_history"), empty).alias("filing_history"),
        F.coalesce(F.col("p.annual_reports"), empty).alias("annual_reports"),
        F.coalesce(F.col("p.assessments"), empty).alias("assessments"),
    )


# --- Missouri bulk -------------------------------------------------------------

def mo_bulk_backfill(spark, captures, profiles, start, end, done: DataFrame | None = None,
                     out_root=None, candidates=None) -> DataFrame:
    """MO: rendered detail pages; unusable pages are classified, finished IDs skipped."""
    cand = id_range(spark, profiles, "MO", start, end) if candidates is None else candidates
    if done is not None:
        cand = cand.join(done.select("id"), "id", "left_anti")
    pages = mo.mo_bulk_pages(captures)
    used = earliest(pages, ["entity_key"], F.col("page.page_class") == "content", extra=("page",))
    last = pages.groupBy("entity_key").agg(
        F.max(F.struct("attempt", "fetched_at", "capture_id", F.col("page.page_class").alias("cls"))).alias("l"))
    out = cand.join(used.select("entity_key", F.col("page").alias("p")), "entity_key", "left").join(last, "entity_key", "left")
    out = out.withColumn("outcome", F.when(F.col("p").isNotNull(), "saved")
                         .otherwise(F.coalesce(F.col("l.cls"), F.lit("no_page"))))
    if out_root is not None:
        out = settled(out)
        saved = out.filter(F.col("outcome") == "saved")
        general = F.struct(*[F.col(f"p.{c}").alias(label) for c, label in zip(mo.BULK_COLUMNS, MO_GENERAL_LABELS)])

        def table(name):
            return F.transform(F.filter("p.tables", lambda t: t["table_name"] == name), lambda t: t["fields"])

        rec = saved.select(F.col("id").alias("ID"), general.alias("General Information"),
                           table("filings").alias("Filings"), table("addresses").alias("Principal Office Addresses"),
                           table("contacts").alias("Contacts"))
        sinks.write_jsonl(rec, f"{out_root}/records")
        sinks.write_progress(saved.select(F.lit("MO").alias("state"), "id"), f"{out_root}/done")
    return out.select("entity_key", "outcome")


MO_GENERAL_LABELS = ["Name(s)", "Principal Office Address", "Type", "Charter No.", "Domesticity",
                     "Registered Agent", "Status", "Date Formed", "Duration", "Report Due"]


# --- Mississippi ---------------------------------------------------------------

def ms_outcomes(spark, captures, profiles, start, end, n: int = 100, candidates=None) -> DataFrame:
    """Outcome, shard and chosen pages of every MS candidate."""
    cand = id_range(spark, profiles, "MS", start, end) if candidates is None else candidates
    total = max(end - start + 1, 0)
    shard, first, last = shard_columns(F.col("id"), start, total, n)
    cand = cand.select("id", "entity_key", shard.alias("shard"), first.alias("shard_start"), last.alias("shard_end"))
    cap = of_profile(captures, "ms")
    search = earliest(cap.filter(F.col("step") == "search"), ["entity_key"], status_ok(cap))
    fids = ms_filing_ids(cap)
    search = search.join(fids, "capture_id", "left")
    detail = earliest(cap.filter(F.col("step") == "detail"), ["entity_key", "ref"], status_ok(cap))
    out = cand.join(search.select("entity_key", "filing_id", F.lit(True).alias("has_search")), "entity_key", "left")
    out = out.join(detail.select("entity_key", F.col("ref").alias("filing_id"), F.col("capture_id").alias("detail_id")),
                   ["entity_key", "filing_id"], "left")
    outcome = (F.when(F.col("detail_id").isNotNull(), "saved")
               .when(F.col("has_search") & F.col("filing_id").isNull(), "no_hit")
               .otherwise("no_page"))
    return out.withColumn("outcome", outcome)


def write_outcome_ledger(outcomes: DataFrame, captures: DataFrame, profile: str, path: str,
                         files: int = 8) -> None:
    """Append candidates' outcomes to a Parquet ledger in the order they finished.

    A candidate finished when its last capture was fetched; never-captured
    candidates come last.  The rows are range-partitioned on that time into
    ``files`` parts, so a stream over the ledger sees them in time order.
    """
    last = of_profile(captures, profile).groupBy("entity_key").agg(F.max("fetched_at").alias("finished_at"))
    rows = outcomes.join(last, "entity_key", "left").select(
        F.col("id").cast("long"), "entity_key", F.col("shard").cast("int"), "shard_start", "shard_end", "outcome",
        "finished_at")
    order = F.coalesce(F.unix_micros("finished_at"), F.lit((1 << 62)))
    rows.repartitionByRange(files, order, "id").sortWithinPartitions(order, "id").write.mode("append").parquet(path)


def ms_filing_ids(cap: DataFrame) -> DataFrame:
    from charterbase.operators.hits import ms_search_hits

    return ms_search_hits(cap).select("capture_id", "filing_id")


def ms_backfill(spark, captures, profiles, start, end, n: int = 100, out_root=None) -> DataFrame:
    """MS: the range in ``n`` contiguous shards; records per shard, then one merged, sorted output."""
    out = ms_outcomes(spark, captures, profiles, start, end, n)
    if out_root is not None:
        out = settled(out)
        pages = ms.ms_detail_pages(of_profile(captures, "ms")).select(
            F.col("capture_id").alias("detail_id"), "page").dropDuplicates(["detail_id"])
        saved = out.filter(F.col("outcome") == "saved").join(pages, "detail_id", "left")
        rec = saved.select(
            "shard_start", "shard_end",
            F.transform("page.name_history", lambda r: F.struct(r["name"].alias("Name"),
                                                                r["name_type"].alias("NameType"))).alias("NameHistory"),
            map_last_wins(F.col("page.business_info")).alias("BusinessInformation"),
            F.col("page.registered_agent").alias("RegisteredAgent"),
            F.transform("page.officers", lambda r: F.struct(r["name"].alias("Name"),
                                                            r["title"].alias("Title"))).alias("OfficersDirectors"),
            F.col("id").alias("BusinessId"), F.col("filing_id").alias("FilingId"),
        )
        sinks.write_jsonl(rec, f"{out_root}/shards", partition_by=("shard_start",))
        marks = progress_marks_from(out, spark, start, end, n)
        sinks.write_progress(marks, f"{out_root}/progress")
        merged = spark.read.schema(rec.schema).json(f"{out_root}/shards")
        merged.orderBy(F.coalesce(F.col("BusinessId"), F.lit(0)), "shard_start").drop("shard_start", "shard_end").write.mode(
            "overwrite").json(f"{out_root}/merged")
    return out.select("entity_key", "shard", "outcome")


def progress_marks_from(outcomes: DataFrame, spark, start, end, n) -> DataFrame:
    """Per shard: the last ID of the unbroken run of finished IDs (saved or no_hit)."""
    shards = shard_table(spark, start, end, n)
    unfinished = outcomes.groupBy("shard").agg(
        F.min(F.when(~F.col("outcome").isin("saved", "no_hit"), F.col("id"))).alias("gap"))
    out = shards.join(unfinished, "shard", "left")
    return out.select("shard", "shard_start", F.coalesce(F.col("gap") - 1, F.col("shard_end")).alias("last_id"))


def shard_summary_from(outcomes: DataFrame, spark, start, end, n) -> DataFrame:
    shards = shard_table(spark, start, end, n)
    counts = outcomes.groupBy("shard").agg(*[F.count_if(F.col("outcome") == o).alias(o)
                                             for o in ("saved", "no_page", "no_hit")])
    out = shards.join(counts, "shard", "left")
    size = F.col("shard_end") - F.col("shard_start") + 1
    saved = F.coalesce("saved", F.lit(0))
    no_hit = F.coalesce("no_hit", F.lit(0))
    return out.select("shard", "shard_start", "shard_end", saved.cast("long").alias("saved"),
                      (size - saved - no_hit).cast("long").alias("no_page"), no_hit.cast("long").alias("no_hit"))


# --- Wyoming -------------------------------------------------------------------

def wy_backfill(spark, captures, year: int, start: int, end: int, out_root=None) -> DataFrame:
    """WY: filing keys of one year; the search link leads to the filing page."""
    from charterbase.operators.ranges import filing_id_range

    cand = filing_id_range(spark, year, start, end)
    return wy_backfill_keys(captures, cand, out_root)


def wy_backfill_keys(captures, cand: DataFrame, out_root=None) -> DataFrame:
    """WY: the outcome of each filing key; unusable pages of any key go to the quarantine."""
    from charterbase.operators.records import quarantine_pages, write_quarantine

    cap = of_profile(captures, "wy")
    sp = wy.wy_search_pages(cap, non_blank=True)
    s_used = earliest(sp, ["entity_key"], F.lit(True), extra=("page",))
    dp = wy.wy_detail_pages(cap)
    d_used = earliest(dp, ["entity_key", "ref"], F.lit(True), extra=("page",))
    out = cand.join(s_used.select("entity_key", F.col("page.link").alias("link"), F.lit(True).alias("has_search")),
                    "entity_key", "left")
    out = out.join(d_used.select("entity_key", F.col("ref").alias("link"), F.col("page").alias("p")),
                   ["entity_key", "link"], "left")
    nonempty = (F.size("p.general") > 0) | (F.size("p.history") > 0) | (F.size("p.parties") > 0)
    outcome = (F.when(F.col("p").isNotNull() & nonempty, "saved").when(F.col("p").isNotNull(), "empty")
               .when(F.col("has_search") & F.col("link").isNull(), "no_hit").otherwise("no_page"))
    out = out.withColumn("outcome", outcome)
    if out_root is not None:
        out = settled(out)
        saved = out.filter(F.col("outcome") == "saved")
        sinks.write_jsonl(saved.select(F.col("entity_key").alias("Filing ID"), wy_record(F.col("p")).alias("r")).select(
            "Filing ID", "r.*"), f"{out_root}/records")
        write_quarantine(quarantine_pages(cap), f"{out_root}/quarantine")
    return out.select("entity_key", "outcome")


def wy_record(p: Column) -> Column:
    general = map_last_wins(p["general"])
    history = F.transform(p["history"], lambda h: F.struct(
        h["title"].alias("Title"), h["date"].alias("Date"),
        F.when(F.size(h["changes"]) > 0, F.map_from_entries(F.transform(h["changes"], lambda c: F.struct(
            c["field"], F.struct(c["from_value"].alias("From"), c["to_value"].alias("To")))))).alias("Details")))
    parties = F.transform(p["parties"], lambda x: F.struct(x["role"].alias("Role"), x["organization"].alias("Organization"),
                                                          x["address"].alias("Address")))
    return F.struct(general.alias("General information"), history.alias("History"), parties.alias("Parties"))
