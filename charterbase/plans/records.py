"""Record assembly: each profile's sections nested under the registry's own labels.

The extraction jobs keep snake_case columns (labels such as ``Charter No.``
contain dots); records restore the labels the registries publish, so a record
serialises to the same JSON shape the registries' own tools wrote.  Every
builder takes the parsed page struct(s) of one entity and returns a struct
column; ``assemble_records`` serialises one record per run and entity for all
fourteen profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charterbase.operators.attempts import first_usable_attempt
from charterbase.plans import al, ca, de, fl, mo, ms, nc, oh, pa, wy
from charterbase.plans.common import map_last_wins
from charterbase.schemas import PROFILES

# AL role sections and the key prefix of their entries.
AL_ROLE_SECTIONS = [("Organizers", "Organizer"), ("Members", "Member"), ("Directors", "Director"),
                    ("Incorporators", "Incorporator")]
FL_FILING_LABELS = [label for _, label in fl.FILING_LABELS]
MO_LOOKUP_GENERAL = ["Name", "Type", "Charter No.", "Domesticity", "Home State", "Status", "Duration",
                     "Date Formed", "Renewal Month", "Report Due"]
NC_ADDRESS_KEYS = ["mailing address", "Principal office address", "Registered office address",
                   "Registered mailing address"]


def al_record(p: Column) -> Column:
    general = F.struct(p["entity_name"].alias("Entity Name"),
                       *[p[c].alias(label) for c, label in zip(al.GENERAL_COLUMNS, al.GENERAL_LABELS)])
    def role_rows(role):
        # Spark reads a second lambda parameter as the element index, so the role is
        # bound by this closure rather than a default argument.
        rows = F.filter(p["parties"], lambda x: x["role"] == role)
        return F.transform(rows, lambda x: F.struct(
            x["name"].alias(f"{role} Name"), x["street_address"].alias(f"{role} Street Address"),
            x["mailing_address"].alias(f"{role} Mailing Address")))

    roles = [role_rows(role).alias(section) for section, role in AL_ROLE_SECTIONS]
    tx = F.transform(p["transactions"], lambda t: F.map_from_arrays(
        F.array(F.lit("Transaction Date"), t["label"]), F.array(t["date"], t["value"])))
    docs = F.transform(F.when(F.size(p["documents"]) > 0, p["documents"]).otherwise(F.array(F.lit(""))),
                       lambda d: F.struct(d.alias(al.DOCUMENT_LABEL)))
    # the registry's key for scanned documents ends in a space
    return F.struct(general.alias("General Information"), *roles, tx.alias("Transactions"),
                    docs.alias("Scanned Documents "))


def ca_record(details: Column, name: Column) -> Column:
    def pair(d: Column) -> Column:
        label, value = ca.clean_detail(d["LABEL"], d["VALUE"])
        return F.struct(label.alias("label"), value.alias("value"))

    pairs = F.transform(details, pair)
    with_name = F.concat(F.array(F.struct(F.lit("Business Name").alias("label"), name.alias("value"))), pairs)
    return map_last_wins(with_name)


def de_record(p: Column, page_url: Column) -> Column:
    from charterbase.plans.backfills import DE_AGENT_LABELS, DE_GENERAL_LABELS

    cols = de.DETAIL_COLUMNS
    return F.struct(
        F.struct(*[p[c].alias(label) for c, label in zip(cols[:7], DE_GENERAL_LABELS)]).alias("General Information"),
        F.struct(*[p[c].alias(label) for c, label in zip(cols[7:], DE_AGENT_LABELS)]).alias("Registered Agent Information"),
        page_url.alias("page_url"))


def fl_record(p: Column) -> Column:
    kind, name = fl.split_type_and_name_cols(p["heading"])

    def people(section):
        rows = F.filter(p["officers"], lambda o: o["section"] == section)
        return F.transform(rows, lambda o: F.struct(o["title"].alias("title"), o["name"].alias("name"),
                                                    o["address"].alias("address")))

    return F.struct(
        name.alias("Name"), kind.alias("Type"),
        *[p[c].alias(label) for (c, _), label in zip(fl.FILING_LABELS, FL_FILING_LABELS)],
        p["mailing_address"].alias(fl.MAILING), p["registered_agent"].alias(fl.AGENT),
        people("officers").alias("Officer/Director Detail"),
        people("authorized_persons").alias("Authorized Person(s) Detail"),
        p["annual_reports"].alias(fl.ANNUAL))


def mo_lookup_record(p: Column, addresses: Column, page_url: Column) -> Column:
    general = F.struct(*[p[c].alias(label) for (c, _), label in zip(mo.LOOKUP_LABELS[:10], MO_LOOKUP_GENERAL)])
    agent = F.struct(p["registered_agent"].alias("Registered Agent"),
                     p["principal_office_address"].alias("Principal Office Address"))
    addrs = F.transform(F.coalesce(addresses, F.array()), lambda a: F.struct(
        a["type"].alias("type"), a["address"].alias("Address"), a["since"].alias("Since"), a["to"].alias("To")))
    return F.struct(general.alias("General Information"), agent.alias("Registered Agent Information"),
                    F.struct(p["managed_by"].alias("Managed by")).alias("Managers"), addrs.alias("Addresses"),
                    page_url.alias("page_url"))


def nc_record(p: Column) -> Column:
    general = F.struct(*[p[c].alias(label) for c, label in nc.GENERAL_LABELS])
    addresses = F.struct(*[p[c].alias(label) for (c, _), label in zip(nc.ADDRESS_LABELS, NC_ADDRESS_KEYS)])
    officials = F.transform(p["officials"], lambda o: F.struct(
        o["title"].alias("title"), o["name"].alias("Name"), o["address"].alias("Address")))
    return F.struct(general.alias("General Information"), addresses.alias("Addresses"),
                    officials.alias("Company Officials"))


def ms_record(p: Column, business_id: Column, filing_id: Column) -> Column:
    return F.struct(
        F.transform(p["name_history"], lambda r: F.struct(r["name"].alias("Name"), r["name_type"].alias("NameType"))).alias("NameHistory"),
        map_last_wins(p["business_info"]).alias("BusinessInformation"),
        p["registered_agent"].alias("RegisteredAgent"),
        F.transform(p["officers"], lambda r: F.struct(r["name"].alias("Name"), r["title"].alias("Title"))).alias("OfficersDirectors"),
        business_id.alias("BusinessId"), filing_id.alias("FilingId"))


def mo_bulk_record(p: Column, key: Column) -> Column:
    from charterbase.plans.backfills import MO_GENERAL_LABELS

    general = F.struct(*[p[c].alias(label) for c, label in zip(mo.BULK_COLUMNS, MO_GENERAL_LABELS)])

    def table(name):
        return F.transform(F.filter(p["tables"], lambda t: t["table_name"] == name), lambda t: t["fields"])

    return F.struct(key.try_cast("long").alias("ID"), general.alias("General Information"),
                    table("filings").alias("Filings"), table("addresses").alias("Principal Office Addresses"),
                    table("contacts").alias("Contacts"))


def pa_record(entries: Column, title: Column, ref: Column) -> Column:
    from charterbase.operators.hits import pa_entity_number, pa_name, pa_title_parts
    from charterbase.plans.backfills import PA_DETAIL_URL, PA_RECORD_LABELS, pa_officer_array

    first, former = pa_title_parts(F.coalesce(title, F.array().cast("array<string>")))
    details = F.struct(pa_name(first).alias("Name"), former.alias("Former Name"),
                       pa_entity_number(first).alias("Entity Number"),
                       *[c.alias(label) for c, label in zip(pa.detail_columns_of(entries), PA_RECORD_LABELS)])
    return F.struct(details.alias("Business Entity Details"), pa_officer_array(entries).alias("Officers"),
                    F.concat(F.lit(PA_DETAIL_URL), ref).alias("page_url"))


def hit_titles(captures: DataFrame) -> DataFrame:
    """The title of the matching PA search hit that led to each detail page: entity_key, ref, title.

    The page itself has no name.  Hits of one page have the same title unless it was renamed; the latest one counts.
    """
    from charterbase.operators.hits import json_search_hits, match_hits_numeric

    hits = match_hits_numeric(json_search_hits(captures, ("pa",)))
    return hits.groupBy("entity_key", F.col("id").alias("ref")).agg(F.max_by("title", "capture_id").alias("title"))


def ny_record(document: Column, names: Column) -> Column:
    """JSON text of an entity's document and its assumed-name history, which may be null."""
    return F.concat(F.lit('{"entity_information":'), document, F.lit(',"entity_assumed_name_history":'),
                    F.coalesce(names, F.lit("null")), F.lit("}"))


def oh_record() -> Column:
    listing = F.from_json("listing", oh.LISTING_SCHEMA)
    filings = F.transform(F.coalesce(listing, F.array()), lambda f: F.struct(
        f["tran_code_desc"].alias("filing_type"), f["effect_date"].alias("date_of_filing"),
        f["processing_id"].alias("document_id")))
    return F.struct(*[F.col(n) for n, _ in oh.ENTITY_FIELDS], filings.alias("filings"),
                    oh.oh_url("entity_key").alias("url"))


# --- all profiles ---------------------------------------------------------------------

KEY = ["run_id", "profile", "entity_key"]


def _details(fua: DataFrame, profile: str, step: str = "detail") -> DataFrame:
    return fua.filter((F.col("profile") == profile) & (F.col("step") == step) & F.col("usable")).select(
        "run_id", "profile", "entity_key", "ref", "capture_id")


def _json(record: Column) -> Column:
    return F.to_json(record)


def assemble_records(captures: DataFrame) -> DataFrame:
    """One serialised record per (run_id, profile, entity_key) for all fourteen profiles.

    Each record is built from the first usable attempt of each of its pages.
    """
    return assemble_records_flagged(captures).drop("parse_error")


def assemble_records_flagged(captures: DataFrame, fua: DataFrame | None = None, profiles=None) -> DataFrame:
    """``assemble_records`` plus ``parse_error``: the page parsed but broke a registry rule.

    Only AL has such a rule (a role with fewer addresses than names); its record
    is still built, and callers that answer lookups turn the flag into an error.
    ``fua`` may pass in a :func:`first_usable_attempt` the caller already holds;
    ``profiles`` limits the records to those registries (all when None).
    """
    fua = first_usable_attempt(captures) if fua is None else fua
    want = set(PROFILES if profiles is None else profiles)
    parts = []

    def pages(df, extra=()):
        return df.select(F.col("capture_id"), F.col("page").alias("p"), *extra).dropDuplicates(["capture_id"])

    if "al" in want:
        d = _details(fua, "al").join(pages(al.al_pages(captures)), "capture_id")
        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"), _json(al_record(F.col("p"))).alias("record"),
                              F.col("p.parse_error").alias("parse_error")))

    if "ca" in want:
        d = _details(fua, "ca").join(ca.ca_drawers(captures).select("capture_id", "details").dropDuplicates(["capture_id"]),
                                     "capture_id")
        name = F.regexp_replace(F.coalesce(F.get(F.filter("details", lambda x: x["LABEL"] == "Business Name"), 0)["VALUE"],
                                           F.lit("")), "^\\s+|\\s+$", "")
        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"), _json(ca_record(F.col("details"), name)).alias("record")))

    if "de" in want:
        d = _details(fua, "de").join(pages(de.de_detail_pages(captures)), "capture_id")
        from charterbase.operators.records import DE_PAGE_PATH

        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"), _json(de_record(F.col("p"), F.lit(DE_PAGE_PATH))).alias("record")))

    if "fl" in want:
        d = _details(fua, "fl").join(pages(fl.fl_pages(captures)), "capture_id")
        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"), _json(fl_record(F.col("p"))).alias("record")))

    if "mo_lookup" in want:
        d = _details(fua, "mo_lookup").join(pages(mo.mo_lookup_detail_pages(captures)), "capture_id")
        addr_pages = mo.map_pages(mo.pages_of(captures, "mo_lookup", "addresses"), mo.parse_mo_lookup_addresses,
                                  mo.ADDRESS_PAGE, keep=("capture_id",))
        a = _details(fua, "mo_lookup", "addresses").join(pages(addr_pages), "capture_id").select(
            "run_id", "entity_key", F.col("p.rows").alias("addresses"))
        d = d.join(a, ["run_id", "entity_key"], "left")
        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"), _json(mo_lookup_record(F.col("p"), F.col("addresses"), F.col("ref"))).alias("record")))

    if "nc" in want:
        d = _details(fua, "nc").join(pages(nc.nc_pages(captures)), "capture_id")
        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"), _json(nc_record(F.col("p"))).alias("record")))

    if "ms" in want:
        d = _details(fua, "ms").join(pages(ms.ms_detail_pages(captures)), "capture_id")
        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"), _json(ms_record(F.col("p"), F.col("entity_key").try_cast("long"), F.col("ref"))).alias("record")))

    if "mo_bulk" in want:
        d = _details(fua, "mo_bulk").join(pages(mo.mo_bulk_pages(captures)), "capture_id")
        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"), _json(mo_bulk_record(F.col("p"), F.col("entity_key"))).alias("record")))

    if "wy" in want:
        d = _details(fua, "wy").join(pages(wy.wy_detail_pages(captures)), "capture_id")
        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"), _json(F.struct(F.col("entity_key").alias("Filing ID"),
                                                   *_wy_parts(F.col("p")))).alias("record")))

    if "pa" in want:
        lists = pa.detail_lists(captures).select("capture_id", "entries").dropDuplicates(["capture_id"])
        d = _details(fua, "pa").join(lists, "capture_id").join(hit_titles(captures), ["entity_key", "ref"], "left")
        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"),
                              _json(pa_record(F.col("entries"), F.col("title"), F.col("ref"))).alias("record")))

    if "oh" in want:
        ohp = oh.oh_parsed(captures).filter("valid").dropDuplicates(["capture_id"])
        d = _details(fua, "oh").join(ohp.drop("run_id", "entity_key", "fetched_at", "attempt"), "capture_id")
        parts.append(d.select(*KEY, F.col("capture_id").alias("_order"), F.to_json(oh_record(), {"ignoreNullFields": "false"}).alias("record")))

    from charterbase.plans.backfills import co_records, md_records, ny_records

    if "co" in want:
        c = co_records(captures)
        parts.append(c.select("run_id", F.lit("co").alias("profile"), "entity_key", F.to_json(F.struct(
            F.col("details").alias("Details"), F.col("registered_agent").alias("Registered Agent"),
            F.col("history").alias("History and Documents"))).alias("record")))
    if "md" in want:
        m = md_records(captures)
        parts.append(m.select("run_id", F.lit("md").alias("profile"), "entity_key", F.to_json(F.struct(
            F.col("entity_key").alias("Business ID"), F.col("general").alias("General Information"),
            F.col("filing_history").alias("Filing History"),
            F.col("annual_reports").alias("Annual Report/Personal Property Tax Filings"),
            F.col("assessments").alias("Personal Property Assessments Summary"))).alias("record")))
    if "ny" in want:
        n = ny_records(captures)
        parts.append(n.select("run_id", F.lit("ny").alias("profile"), "entity_key", ny_record(
            F.col("entity_information"), F.col("entity_assumed_name_history")).alias("record")))

    out = None
    for p in parts:
        if "parse_error" not in p.columns:
            p = p.withColumn("parse_error", F.lit(False))
        if "_order" not in p.columns:
            p = p.withColumn("_order", F.lit(0).cast("long"))
        out = p if out is None else out.unionByName(p)
    if out is None:
        return captures.sparkSession.createDataFrame(
            [], "run_id string, profile string, entity_key string, record string, parse_error boolean")
    # a run with several usable detail pages (DE keeps every search hit) gets the
    # record of its lowest detail capture_id, the same one on every run of the job
    one = out.groupBy(*KEY).agg(F.min_by(F.struct("record", "parse_error"), "_order").alias("r"))
    return one.select(*KEY, F.col("r.record").alias("record"), F.col("r.parse_error").alias("parse_error"))


def _wy_parts(p: Column):
    from charterbase.plans.backfills import wy_record

    r = wy_record(p)
    return [r["General information"].alias("General information"), r["History"].alias("History"),
            r["Parties"].alias("Parties")]

