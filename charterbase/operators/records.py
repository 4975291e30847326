"""Choosing hits, attaching details, validating and tidying records.

``first_hit`` and ``join_hits_details`` turn search results into the pages a
record is built from; ``filter_valid_records`` replaces the failure shells the
registries' tools wrote with explicit reasons; the rest are small column jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.operators.attempts import first_usable_attempt
from charterbase.operators.joins import SIDE_TABLE_ROWS, bounded_broadcast
from charterbase.operators.hits import (
    ca_name, json_search_hits, match_hits_numeric, match_hits_title, ms_search_hits, pa_entity_number, pa_name,
    pa_title_parts,
)
from charterbase.plans import co, de, mo, nc, oh, pa, wy
from charterbase.plans.common import pages_of
from charterbase.plans.mo import site_base

HIT_KEY = ["run_id", "profile", "entity_key"]


def _usable_searches(fua: DataFrame) -> DataFrame:
    return fua.filter((F.col("step") == "search") & F.col("usable")).select(*HIT_KEY, "capture_id")


def _link_hits(pages: DataFrame) -> DataFrame:
    return pages.select("capture_id", F.explode("page.links").alias("l")).select(
        "capture_id", "l.pos", F.col("l.href").alias("ref"), F.lit(None).cast("array<string>").alias("title"))


def link_search_hits(captures: DataFrame) -> DataFrame:
    """NC and MO lookup detail links of search pages, resolved against the capture's site base."""
    cols = ("capture_id", "profile", "entity_key")
    out = None
    for pages in (nc.nc_search_pages(captures), mo.mo_lookup_search_pages(captures)):
        links = pages.select(*cols, F.explode("page.links").alias("l")).select(
            *cols, F.col("l.pos").cast("int").alias("pos"), F.col("l.link").alias("link"))
        out = links if out is None else out.unionByName(links)
    return out.dropDuplicates(["capture_id", "pos"])


def candidate_hits(captures: DataFrame) -> DataFrame:
    """Matched hits of every profile as (capture_id, pos, ref, title)."""
    jh = json_search_hits(captures)
    ca = match_hits_title(jh).select("capture_id", "pos", F.col("id").alias("ref"), "title")
    pah = match_hits_numeric(jh).select("capture_id", "pos", F.col("id").alias("ref"), "title")
    deh = de.de_search_pages(captures).filter(F.col("page.page_class") == "content").select(
        "capture_id", F.explode("page.hits").alias("h")).select(
        "capture_id", "h.pos", F.coalesce(F.col("h.ref"), F.lit("")).alias("ref"),
        F.lit(None).cast("array<string>").alias("title"))
    msh = ms_search_hits(captures).filter(F.col("filing_id").isNotNull()).select(
        "capture_id", F.lit(0).alias("pos"), F.col("filing_id").alias("ref"), F.lit(None).cast("array<string>").alias("title"))
    wyh = wy.wy_search_hits(captures).filter(F.col("link").isNotNull()).select(
        "capture_id", F.lit(0).alias("pos"), F.col("link").alias("ref"), F.lit(None).cast("array<string>").alias("title"))
    nch = _link_hits(nc.nc_search_pages(captures))
    moh = _link_hits(mo.mo_lookup_search_pages(captures).filter(F.col("page.page_class") == "content"))
    out = ca
    for df in (pah, deh, msh, wyh, nch, moh):
        out = out.unionByName(df)
    return out.dropDuplicates(["capture_id", "pos"])


def _nonempty_details(captures: DataFrame) -> DataFrame:
    """Detail captures of pa and mo_lookup whose page is non-empty."""
    pal = pa.detail_lists(captures).select("capture_id")
    mol = mo.mo_lookup_detail_pages(captures).filter(
        (F.col("page.page_class") == "content")
        & F.coalesce(*[F.col(f"page.{c}") for c, _ in mo.LOOKUP_LABELS]).isNotNull()
    ).select("capture_id")
    return pal.unionByName(mol).distinct()


def first_hit_with_titles(captures: DataFrame, profiles: DataFrame, fua: DataFrame | None = None) -> DataFrame:
    fua = first_usable_attempt(captures) if fua is None else fua
    hits = _usable_searches(fua).join(candidate_hits(captures), "capture_id", "inner")
    details = fua.filter((F.col("step") == "detail") & F.col("usable")).select(
        *HIT_KEY, "ref", F.col("capture_id").alias("detail_id"))
    nonempty = _nonempty_details(captures).withColumnRenamed("capture_id", "detail_id")
    good = details.join(nonempty, "detail_id", "left_semi").select(*HIT_KEY, "ref", F.lit(True).alias("good"))
    hits = hits.join(good, [*HIT_KEY, "ref"], "left")
    needs_detail = F.col("profile").isin("pa", "mo_lookup")
    hits = hits.filter(~needs_detail | F.coalesce(F.col("good"), F.lit(False)))
    # keys inside a state's backfill range come from its backfill; DE backfills keep every hit
    bf = profiles.filter(F.col("family") == "backfill").select(
        F.col("profile"), F.col("id_start"), F.col("id_end"))
    num = F.regexp_extract("entity_key", "([0-9]+)$", 1).try_cast("long")
    hits = hits.join(bounded_broadcast(bf, SIDE_TABLE_ROWS), "profile", "left").withColumn(
        "keep_all", (F.col("profile") == "de") & num.between(F.col("id_start"), F.col("id_end")))
    top = hits.groupBy(*HIT_KEY).agg(F.min("pos").alias("top"))
    hits = hits.join(top, HIT_KEY, "inner").filter(F.col("keep_all") | (F.col("pos") == F.col("top")))
    return hits.select(*HIT_KEY, "pos", "ref", "title")


def first_hit(captures: DataFrame, profiles: DataFrame) -> DataFrame:
    """The top hit per searched key by page order, with the per-profile rules."""
    return first_hit_with_titles(captures, profiles).select(*HIT_KEY, "pos", "ref")


def join_hits_details(captures: DataFrame, profiles: DataFrame, fua: DataFrame | None = None) -> DataFrame:
    """Each chosen hit with its first usable detail capture and the hit fields carried over.

    ``fua`` may pass in a :func:`first_usable_attempt` the caller already holds.
    """
    fua = first_usable_attempt(captures) if fua is None else fua
    hits = first_hit_with_titles(captures, profiles, fua)
    details = fua.filter((F.col("step") == "detail") & F.col("usable")).select(
        *HIT_KEY, "ref", F.col("capture_id").alias("detail_capture_id"))
    out = hits.join(details, [*HIT_KEY, "ref"], "inner")
    first, former = pa_title_parts(F.col("title"))
    p = F.col("profile")
    return out.select(
        *HIT_KEY, "ref", "detail_capture_id",
        F.when(p == "ca", ca_name(F.get(F.col("title"), 0))).when(p == "pa", pa_name(first)).alias("hit_name"),
        F.when(p == "pa", former).alias("hit_former_name"),
        F.when(p == "pa", pa_entity_number(first)).when(p == "ms", F.col("ref"))
        .when(p == "wy", F.col("entity_key")).alias("hit_number"),
    )


# --- validity ----------------------------------------------------------------------

def filter_valid_records(captures: DataFrame) -> DataFrame:
    """One row per detail capture, failed fetches included: valid, or the reason it is not."""
    det = captures.filter(F.col("step") == "detail").select("capture_id", "profile").dropDuplicates(["capture_id"])
    from charterbase.operators.pages import with_usability

    usable = with_usability(captures.filter(F.col("step") == "detail")).select("capture_id", "usable")
    co_ok = co.co_section_pages(captures).select(
        "capture_id", (F.size(F.filter("page.pairs", lambda x: x["section"] == "details")) > 0).alias("ok"))
    oh_ok = oh.oh_parsed(captures).select("capture_id", F.col("valid").alias("ok"))
    wy_ok = wy.wy_detail_pages(captures).select(
        "capture_id", ((F.size("page.general") > 0) | (F.size("page.history") > 0) | (F.size("page.parties") > 0)).alias("ok"))
    from charterbase.plans import al

    al_ok = al.al_pages(captures).select("capture_id", F.lit(True).alias("ok"))
    pa_ok = pa.detail_lists(captures).select("capture_id", F.lit(True).alias("ok"))
    checks = co_ok.unionByName(oh_ok).unionByName(wy_ok).unionByName(al_ok).unionByName(pa_ok)
    checks = checks.groupBy("capture_id").agg(F.max("ok").alias("ok"))
    out = det.join(usable, "capture_id", "left").join(checks, "capture_id", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False)) & F.coalesce(F.col("usable"), F.lit(False))
    rule_profiles = ("co", "oh", "wy", "al", "pa")
    valid = F.when(F.col("profile").isin(*rule_profiles), ok).otherwise(F.coalesce(F.col("usable"), F.lit(False)))
    reason = (F.when(valid, F.lit(None))
              .when(F.col("profile") == "co", "empty_details")
              .when(F.col("profile").isin("oh", "al"), "no_name")
              .when(F.col("profile") == "pa", "no_detail_list")
              .otherwise("empty_record"))
    return out.select("capture_id", "profile", valid.alias("valid"), reason.cast("string").alias("reason"))


# --- folding and versions ---------------------------------------------------------

def fold_label_values(pairs: DataFrame) -> DataFrame:
    """One map per capture from ordered (label, value) pairs; the highest pos wins a label."""
    last = pairs.filter(F.col("label").isNotNull()).groupBy("capture_id", "label").agg(
        F.max_by("value", "pos").alias("value"))
    return last.groupBy("capture_id").agg(F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("fields"))


def latest_per_day(captures: DataFrame) -> DataFrame:
    """The last written record per state, UTC day and entity among ny, oh and pa details."""
    from charterbase.functions.text import utc_day
    from charterbase.operators.pages import is_blank

    det = captures.filter(
        F.col("profile").isin("ny", "oh", "pa") & (F.col("step") == "detail") & (F.col("http_status") == 200)
        & ~is_blank("body")
    ).select("capture_id", "state", "entity_key", "fetched_at").dropDuplicates(["capture_id"])
    day = utc_day(F.col("fetched_at"))
    agg = det.groupBy("state", day.alias("day"), "entity_key").agg(
        F.max(F.struct("fetched_at", "capture_id")).alias("last"), F.count("*").alias("writes"))
    return agg.select("state", "day", "entity_key", F.col("last.capture_id").alias("capture_id"), "writes")


# --- provenance ----------------------------------------------------------------------

# Paths of record pages below each registry's site base.
PA_DETAIL_PATH = "api/FilingDetail/business/"
DE_PAGE_PATH = "eCorp/EntitySearch/NameSearch.aspx"


def add_source_urls(captures: DataFrame) -> DataFrame:
    """A provenance URL per valid record of pa, oh, de and mo_lookup."""
    own = captures.filter(F.col("profile").isin("pa", "oh", "de", "mo_lookup") & (F.col("step") == "detail"))
    valid = filter_valid_records(own).filter("valid").select("capture_id")
    meta = own.select("capture_id", "profile", "entity_key", "ref", "url").dropDuplicates(["capture_id"]).join(valid, "capture_id")
    base = F.coalesce(site_base("url"), F.lit("/"))
    p = F.col("profile")
    link = F.when(F.col("ref").startswith("http"), F.col("ref")).otherwise(
        F.concat(F.regexp_replace(base, "/$", ""), F.lit("/"), F.regexp_replace("ref", "^/+", "")))
    url = (F.when(p == "pa", F.concat(base, F.lit(PA_DETAIL_PATH), F.col("ref")))
           .when(p == "oh", oh.oh_url("entity_key"))
           .when(p == "de", F.concat(base, F.lit(DE_PAGE_PATH)))
           .otherwise(link))
    return meta.select("capture_id", "profile", F.coalesce(url, F.lit("")).alias("page_url"))


# --- cleaning as a job --------------------------------------------------------------

def clean_columns(rows: DataFrame, columns) -> DataFrame:
    """Clean the named text columns of rows with a ``profile`` column, by profile variant.

    Returns one row per input row and column: capture_id, profile, column, value.
    """
    from charterbase.functions.text import clean_by_profile

    stacked = None
    for c in columns:
        part = rows.select("capture_id", "profile", F.lit(c).alias("column"), F.col(c).cast("string").alias("raw"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.select("capture_id", "profile", "column", clean_by_profile(F.col("raw"), F.col("profile")).alias("value"))


def raw_text_columns(captures: DataFrame) -> DataFrame:
    """Raw, uncleaned text of several registries in one long table (capture_id, profile, column, raw)."""
    entries = pa.detail_lists(captures).select("capture_id", F.posexplode("entries").alias("i", "e")).select(
        "capture_id", F.lit("pa").alias("profile"), F.concat(F.col("e.LABEL"), F.lit("#"), F.col("i")).alias("column"),
        F.col("e.VALUE").alias("raw"))
    dep = de.de_detail_pages(captures).filter(F.col("page.page_class") == "content")
    de_cols = None
    for c in de.DETAIL_COLUMNS:
        part = dep.select("capture_id", F.lit("de").alias("profile"), F.lit(c).alias("column"),
                          F.col(f"page.{c}").alias("raw"))
        de_cols = part if de_cols is None else de_cols.unionByName(part)
    ohp = oh.oh_parsed(captures).filter("valid")
    oh_cols = None
    for c, _ in oh.ENTITY_FIELDS:
        part = ohp.select("capture_id", F.lit("oh").alias("profile"), F.lit(c).alias("column"), F.col(c).alias("raw"))
        oh_cols = part if oh_cols is None else oh_cols.unionByName(part)
    return entries.unionByName(de_cols).unionByName(oh_cols).dropDuplicates(["capture_id", "column"])


def clean_raw_columns(captures: DataFrame) -> DataFrame:
    from charterbase.functions.text import clean_by_profile

    raw = raw_text_columns(captures)
    return raw.select("capture_id", "profile", "column", clean_by_profile(F.col("raw"), F.col("profile")).alias("value"))


# --- nested paths ----------------------------------------------------------------------

def _json_path(path: str) -> str:
    return "$." + path if not path.startswith("$") else path


def project_paths(captures: DataFrame, profile: str, step: str, specs) -> DataFrame:
    """One column per (name, path, type, default) spec read from each JSON body."""
    pages = pages_of(captures, profile, step, non_blank=False)
    v = F.try_parse_json("body")
    cols = []
    for name, path, typ, default in specs:
        got = F.try_variant_get(v, _json_path(path), typ)
        cols.append(F.coalesce(got, F.lit(default).cast(typ)).alias(name))
    return pages.select("capture_id", *cols).dropDuplicates(["capture_id"])


OH_SPECS = [
    ("business_name", "data[4].firstpanel[0].business_name", "string", None),
    ("status", "data[4].firstpanel[0].status", "string", None),
    ("charter_num", "data[4].firstpanel[0].charter_num", "long", None),
    ("first_filing_type", "data[2].listing[0].tran_code_desc", "string", ""),
]


def quarantine_pages(captures: DataFrame) -> DataFrame:
    """WY request keys whose pages could not be used, with the body to inspect."""
    cap = captures.filter(F.col("profile") == "wy")
    fua = first_usable_attempt(cap)
    key = ["run_id", "entity_key", "step", "ref"]
    search = fua.filter((F.col("step") == "search") & F.col("usable")).select(*key, "capture_id")
    links = wy.wy_search_hits(cap).select("capture_id", "link")
    no_link = search.join(links, "capture_id", "left").filter(F.col("link").isNull()).select(
        *key, "capture_id", F.lit("no_link").alias("reason"))
    pages = wy.wy_detail_pages(cap).select(
        "capture_id", ((F.size("page.general") > 0) | (F.size("page.history") > 0) | (F.size("page.parties") > 0)).alias("ok"))
    det = cap.filter(F.col("step") == "detail").select(*key, "capture_id", "attempt", "fetched_at").dropDuplicates(["capture_id"])
    det = det.join(pages.dropDuplicates(["capture_id"]), "capture_id", "left")
    per = det.groupBy(*key).agg(F.max(F.coalesce("ok", F.lit(False))).alias("any_ok"),
                                F.max(F.struct("attempt", "fetched_at", "capture_id")).alias("last"))
    empty = per.filter(~F.col("any_ok")).select(*key, F.col("last.capture_id").alias("capture_id"),
                                                F.lit("empty_page").alias("reason"))
    rejects = no_link.unionByName(empty)
    # Only the rejected captures' bodies are needed.  The reject list is small
    # metadata (a share of requests), so it is broadcast to the scan when it fits
    # the bound and the bodies never shuffle; beyond the bound it is a shuffle join.
    wanted = bounded_broadcast(rejects, MAX_REJECTS)
    bodies = cap.select("capture_id", "body").join(wanted.select("capture_id"), "capture_id", "left_semi")
    out = rejects.join(bodies.dropDuplicates(["capture_id"]), "capture_id", "left")
    return out.select("run_id", "entity_key", "step", "capture_id", "reason", "body")


# Rejected WY requests broadcast to the scan that fetches their bodies; beyond it, a shuffle join.
MAX_REJECTS = 1_000_000


def write_quarantine(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("append").partitionBy("step").parquet(path)


# ``latest_per_day`` stated in SQL over the stored captures.
LATEST_DAILY_WRITES_SQL = """
WITH d AS (
  SELECT DISTINCT capture_id, state, entity_key, fetched_at FROM captures
  WHERE profile IN ('ny', 'oh', 'pa') AND step = 'detail' AND http_status = 200
    AND body IS NOT NULL AND regexp_matches(body, '[^\\s\\x0B\\x1C-\\x1F\\x85\\p{Z}]')
)
SELECT state, CAST(timezone('UTC', fetched_at) AS DATE) AS day, entity_key,
       arg_max(capture_id, (fetched_at, capture_id)) AS capture_id, count(*) AS writes
FROM d GROUP BY 1, 2, 3
"""
