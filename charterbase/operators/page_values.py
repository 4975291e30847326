"""What detail pages say, in one shape for all registries: labelled values, registered agents and people.

Each function reads the registries' own extraction jobs, so a value here is exactly the value that those jobs give.
Pass captures whose pages were parsed before (``plans.page_pass``), since every registry is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charterbase.functions.text import WS, squash
from charterbase.operators import hits
from charterbase.plans import al, ca, co, de, fl, md, mo, ms, nc, ny, oh, pa, wy

# Registries whose pages give a fixed set of fields; the others give whatever labels a page shows.
FIXED_FIELDS = {
    "al": ["entity_name", *al.GENERAL_COLUMNS],
    "de": de.DETAIL_COLUMNS,
    "fl": ["name", "type", *[c for c, _ in fl.FILING_LABELS]],
    "mo_bulk": mo.BULK_COLUMNS,
    "mo_lookup": [c for c, _ in mo.LOOKUP_LABELS],
    "nc": [c for c, _ in nc.GENERAL_LABELS],
    "oh": [c for c, _ in oh.ENTITY_FIELDS],
    "pa": [c for c, _ in pa.DETAIL_LABELS],
}


def filled(value: Column | str) -> Column:
    """Whether a text holds anything but white space; false for null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.rlike("[^" + WS[1:-1] + "]"), F.lit(False))


def united(parts: list[DataFrame]) -> DataFrame:
    """All rows of equally named tables."""
    return reduce(DataFrame.unionByName, parts)


def labelled_values(captures: DataFrame) -> DataFrame:
    """Every field or label of every detail page but NY's: capture_id, profile, field, value."""
    jobs = {"al": al.al_general, "de": de.de_details, "fl": fl.fl_filing_info, "mo_bulk": mo.mo_bulk_general,
            "mo_lookup": mo.mo_lookup_details, "nc": nc.nc_general, "oh": oh.oh_entity, "pa": pa.pa_details}
    parts = []
    for profile, job in jobs.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                          for c in FIXED_FIELDS[profile]])
        parts.append(job(captures).select("capture_id", F.lit(profile).alias("profile"), F.inline(pairs)))
    details = co.co_sections(captures).filter(F.col("section") == "details")
    labels = {"ca": ca.ca_details(captures), "co": details, "wy": wy.wy_general(captures),
              "md": md.md_general(captures).withColumn("value", F.array_join("lines", " ")),
              "ms": ms.ms_business_info(captures).select("capture_id", F.explode("fields").alias("label", "value"))}
    parts += [rows.select("capture_id", F.lit(profile).alias("profile"), F.col("label").alias("field"), "value")
              for profile, rows in labels.items()]
    return united(parts)


def telling_pages(captures: DataFrame) -> DataFrame:
    """capture_id of every detail page from which any value can be read; NY documents must name the entity."""
    documents = ny.ny_documents(captures, "detail").filter(filled(F.get_json_object("doc", "$.entityName")))
    return labelled_values(captures).filter(filled("value")).select("capture_id").union(
        documents.select("capture_id")).distinct()


def last_labelled(rows: DataFrame, label: str, value: Column | str = "value") -> DataFrame:
    """The value of a page's last pair with this label: capture_id, value."""
    return rows.filter(F.col("label") == label).groupBy("capture_id").agg(F.max_by(value, "pos").alias("value"))


def whole_mo_pages(captures: DataFrame) -> DataFrame:
    """MO bulk pages with all their general values, which go by position."""
    return mo.mo_bulk_pages(captures).filter(
        (F.col("page.page_class") == "content") & (F.col("page.n_values") >= len(mo.BULK_POSITIONS)))


def registered_agents(captures: DataFrame) -> DataFrame:
    """The registered agent of every detail page that names one: capture_id, agent.

    Names are lower-cased with single spaces, so spellings that differ only in these are one agent.  NY, OH, PA and WY
    pages name none, nor do MO pages on which a general value is missing, since their values go by position.
    """
    def first_line(text: Column) -> Column:
        return F.get(F.filter(F.split(text, "\\R"), filled), 0)

    def pages(rows: DataFrame, column: str) -> DataFrame:
        return rows.select("capture_id", F.col(column).alias("agent"))

    found = united([
        pages(al.al_general(captures), "registered_agent_name"),
        pages(de.de_details(captures), "agent_name"),
        pages(fl.fl_pages(captures), "page.agent_name"),
        pages(whole_mo_pages(captures), "page.registered_agent"),
        pages(mo.mo_lookup_details(captures), "registered_agent"),
        pages(nc.nc_general(captures), "registered_agent"),
        pages(ms.ms_business_info(captures), "registered_agent"),
        pages(last_labelled(ca.ca_details(captures), "Agent", first_line(F.col("value"))), "value"),
        pages(last_labelled(co.co_sections(captures).filter(F.col("section") == "registered_agent"), "Name"), "value"),
        pages(last_labelled(md.md_general(captures), "Resident Agent", F.get("lines", 0)), "value"),
    ])
    return found.filter(filled("agent")).select("capture_id", F.lower(squash("agent")).alias("agent")).dropDuplicates(
        ["capture_id"])


def statuses(captures: DataFrame) -> DataFrame:
    """The entity's status on every detail page that gives one: capture_id, status, lower-cased with single spaces.

    DE pages give none, nor do MO bulk pages on which a general value is missing.
    """
    def pages(rows: DataFrame, status: Column | str) -> DataFrame:
        return rows.select("capture_id", (F.col(status) if isinstance(status, str) else status).alias("status"))

    lines = md.md_general(captures).withColumn("value", F.array_join("lines", " "))
    pairs = [ca.ca_details(captures), co.co_sections(captures).filter(F.col("section") == "details"), lines,
             wy.wy_general(captures)]
    found = united([
        pages(al.al_general(captures), "status"), pages(fl.fl_filing_info(captures), "status"),
        pages(whole_mo_pages(captures), "page.status"), pages(mo.mo_lookup_details(captures), "status"),
        pages(oh.oh_entity(captures), "status"), pages(pa.pa_details(captures), "status"),
        pages(nc.nc_pages(captures), "page.own_status"),
        pages(ms.ms_business_info(captures), F.col("fields")["Status"]),
        pages(ny.ny_documents(captures, "detail"), F.get_json_object("doc", "$.status")),
        *[pages(last_labelled(rows, "Status"), "value") for rows in pairs]])
    return found.filter(filled("status")).select("capture_id", F.lower(squash("status")).alias("status")).dropDuplicates(
        ["capture_id"])


def current_names(captures: DataFrame) -> DataFrame:
    """The entity's name on every page that gives it: capture_id, name.

    CA and PA detail pages carry none, so there the search hits that match the searched key give it.
    """
    def pages(rows: DataFrame, column: str = "value") -> DataFrame:
        return rows.select("capture_id", F.col(column).alias("name"))

    found = hits.json_search_hits(captures)
    lines = md.md_general(captures).withColumn("value", F.array_join("lines", " "))
    return united([
        pages(al.al_general(captures), "entity_name"), pages(de.de_details(captures), "entity_name"),
        pages(fl.fl_filing_info(captures), "name"), pages(mo.mo_bulk_general(captures), "names"),
        pages(mo.mo_lookup_details(captures), "name"), pages(nc.nc_general(captures), "legal_name"),
        pages(oh.oh_entity(captures), "business_name"),
        pages(ny.ny_documents(captures, "detail").withColumn("value", F.get_json_object("doc", "$.entityName"))),
        pages(co.co_sections(captures).filter("section = 'details' and label = 'Name'")),
        pages(wy.wy_general(captures).filter("label = 'Name'")), pages(lines.filter("label = 'Business Name'")),
        pages(ms.ms_name_history(captures).filter("name_type = 'Current'"), "name"),
        pages(hits.normalize_names(hits.match_hits_title(found)), "name"),
        pages(hits.normalize_names(hits.match_hits_numeric(found)), "name")])


def former_names(captures: DataFrame) -> DataFrame:
    """Names that MS pages and matching PA search hits call former ones: capture_id, name."""
    found = hits.split_former_names(hits.match_hits_numeric(hits.json_search_hits(captures)))
    return ms.ms_name_history(captures).filter("name_type = 'Former'").select("capture_id", "name").union(
        found.select("capture_id", "former_name"))


def assumed_names(captures: DataFrame) -> DataFrame:
    """Names under which NY entities do business: capture_id, name."""
    rows = F.from_json("doc", "rows array<struct<assumedName string>>")["rows"]
    return ny.ny_documents(captures, "assumed_names").select("capture_id", F.explode(rows["assumedName"]).alias("name"))


def named_people(captures: DataFrame) -> DataFrame:
    """People and firms with their address on every detail page that lists them: capture_id, name, address."""
    contacts = mo.mo_bulk_tables(captures).filter(F.col("table_name") == "contacts")
    return united([
        al.al_parties(captures).select("capture_id", "name", F.col("mailing_address").alias("address")),
        fl.fl_officers(captures).select("capture_id", "name", "address"),
        nc.nc_officials(captures).select("capture_id", "name", "address"),
        pa.pa_officers(captures).select("capture_id", "name", "address"),
        wy.wy_parties(captures).select("capture_id", F.col("organization").alias("name"), "address"),
        contacts.select("capture_id", F.col("fields")["Name"].alias("name"), F.col("fields")["Address"].alias("address")),
    ])


def detail_log(captures: DataFrame, *columns: str) -> DataFrame:
    """The detail pages with status 200, each log row once: capture_id and ``columns``."""
    rows = captures.filter((F.col("step") == "detail") & (F.col("http_status") == 200))
    return rows.select("capture_id", *columns).dropDuplicates(["capture_id"])
