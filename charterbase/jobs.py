"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler calls.  Each one reads the tables it
needs with their declared schemas and hands them to the DataFrame operators in
``plans``, ``operators``, ``sources`` and ``streaming``.  Parameters that a run
would pass (ID ranges, shard counts, ``k``) default to values derived from the
tables themselves, so every job covers all the data it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charterbase.operators import attempts, hits
from charterbase.plans import al, ca, co, de, fl, md, mo, ms, nc, oh, pa, wy
from charterbase.sources import tables


def _cap(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_captures(spark, root)


def _parsed(spark: SparkSession, root: str, profiles=None) -> DataFrame:
    """Captures whose pages were parsed in one pass, for jobs that read several page types."""
    from charterbase.plans.page_pass import parsed_captures
    from charterbase.schemas import PROFILES

    return parsed_captures(spark, root, profiles or PROFILES)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


# --- extraction jobs ---------------------------------------------------------

def al_general(spark, root): return al.al_general(_cap(spark, root))
def al_parties(spark, root): return al.al_parties(_cap(spark, root))
def al_transactions(spark, root): return al.al_transactions(_cap(spark, root))
def al_documents(spark, root): return al.al_documents(_cap(spark, root))
def ca_details(spark, root): return ca.ca_details(_cap(spark, root))
def co_sections(spark, root): return co.co_sections(_cap(spark, root))
def co_history(spark, root): return co.co_history(_cap(spark, root))
def de_details(spark, root): return de.de_details(_cap(spark, root))
def de_search_hits(spark, root): return de.de_search_hits(_cap(spark, root))
def fl_filing_info(spark, root): return fl.fl_filing_info(_cap(spark, root))
def fl_addresses(spark, root): return fl.fl_addresses(_cap(spark, root))
def fl_officers(spark, root): return fl.fl_officers(_cap(spark, root))
def fl_annual_reports(spark, root): return fl.fl_annual_reports(_cap(spark, root))
def split_type_and_name(spark, root): return fl.split_type_and_name(_cap(spark, root))
def md_general(spark, root): return md.md_general(_cap(spark, root))
def md_filing_history(spark, root): return md.md_filing_history(_cap(spark, root))
def md_property_tables(spark, root): return md.md_property_tables(_cap(spark, root))
def mo_bulk_general(spark, root): return mo.mo_bulk_general(_cap(spark, root))
def mo_bulk_tables(spark, root): return mo.mo_bulk_tables(_cap(spark, root))
def mo_lookup_details(spark, root): return mo.mo_lookup_details(_cap(spark, root))
def mo_lookup_addresses(spark, root): return mo.mo_lookup_addresses(_cap(spark, root))
def ms_name_history(spark, root): return ms.ms_name_history(_cap(spark, root))
def ms_business_info(spark, root): return ms.ms_business_info(_cap(spark, root))
def ms_officers(spark, root): return ms.ms_officers(_cap(spark, root))
def nc_general(spark, root): return nc.nc_general(_cap(spark, root))
def nc_addresses(spark, root): return nc.nc_addresses(_cap(spark, root))
def nc_officials(spark, root): return nc.nc_officials(_cap(spark, root))
def oh_entity(spark, root): return oh.oh_entity(_cap(spark, root))
def oh_filings(spark, root): return oh.oh_filings(_cap(spark, root))
def pa_details(spark, root): return pa.pa_details(_cap(spark, root))
def pa_officers(spark, root): return pa.pa_officers(_cap(spark, root))
def wy_general(spark, root): return wy.wy_general(_cap(spark, root))
def wy_history(spark, root): return wy.wy_history(_cap(spark, root))
def wy_field_changes(spark, root): return wy.wy_field_changes(_cap(spark, root))
def wy_parties(spark, root): return wy.wy_parties(_cap(spark, root))
def wy_search_hits(spark, root): return wy.wy_search_hits(_cap(spark, root))
def json_search_hits(spark, root): return hits.json_search_hits(_cap(spark, root))
def ms_search_hits(spark, root): return hits.ms_search_hits(_cap(spark, root))


def link_search_hits(spark, root):
    from charterbase.operators.records import link_search_hits as run

    return run(_cap(spark, root))


def match_hits_numeric(spark, root):
    return hits.match_hits_numeric(hits.json_search_hits(_cap(spark, root)))


def match_hits_title(spark, root):
    return hits.match_hits_title(hits.json_search_hits(_cap(spark, root)))


def normalize_names(spark, root):
    return hits.normalize_names(hits.json_search_hits(_cap(spark, root)))


def extract_entity_numbers(spark, root):
    return hits.extract_entity_numbers(hits.json_search_hits(_cap(spark, root)))


def split_former_names(spark, root):
    return hits.split_former_names(hits.json_search_hits(_cap(spark, root)))


# --- attempt log ---------------------------------------------------------------

def classify_attempts(spark, root):
    return attempts.classify_attempts(_cap(spark, root), _t(spark, root, "retry_policies"))


def retry_backlog(spark, root):
    return attempts.retry_backlog(_cap(spark, root), _t(spark, root, "retry_policies"))


def capture_health(spark, root):
    return attempts.capture_health(_cap(spark, root), _t(spark, root, "retry_policies"))


def first_usable_attempt(spark, root):
    return attempts.first_usable_attempt(_cap(spark, root))


def classify_pages(spark, root):
    from charterbase.operators.pages import classify_pages as classify

    return classify(_cap(spark, root))


# --- ranges, shards and checkpoints ------------------------------------------

def _profiles(spark, root):
    return _t(spark, root, "registry_profiles")


def _span(spark, root, state, start=None, end=None):
    """The asked range; an open side ends where the state's captures do."""
    from charterbase.plans.backfills import default_range

    if start is None or end is None:
        first, last = default_range(_cap(spark, root), _profiles(spark, root), state)
        return first if start is None else start, last if end is None else end
    return start, end


def id_range(spark, root, state=None, start=None, end=None):
    """Candidate IDs of a state's backfill range; without a state those of all states over their captured spans."""
    from charterbase.operators.ranges import id_range as make
    from charterbase.plans.backfills import captured_spans

    profiles = _profiles(spark, root)
    if state is not None:
        return make(spark, profiles, state, *_span(spark, root, state, start, end))
    spans = captured_spans(_cap(spark, root), profiles)
    out = None
    for state in ("CO", "DE", "MD", "MO", "MS", "NY", "OH", "PA", "WY"):
        a, b, inclusive = spans.get(state, (0, -1, True))
        df = make(spark, profiles, state, a, b if inclusive else b + 1, inclusive)
        out = df if out is None else out.unionByName(df)
    return out


def bucket_id_range(spark, root):
    """100 shards of every backfill state's registry range."""
    from charterbase.operators.ranges import bucket_all_ranges

    return bucket_all_ranges(spark, _profiles(spark, root), 100)


def read_progress(spark, root):
    from charterbase.sources.progress import read_progress as read

    return read(_t(spark, root, "progress_lines"))


def distinct_completed(spark, root):
    from charterbase.sources.progress import distinct_completed as done

    return done(_t(spark, root, "progress_lines"))


def resume_backfill(spark, root):
    from charterbase.sources.progress import resume_backfill as resume

    return resume(_t(spark, root, "progress_lines"))


def pending_ids(spark, root):
    """MO candidates over the span its ledgers cover, minus the finished ones."""
    from charterbase.operators.ranges import id_range as make
    from charterbase.sources.progress import done_span
    from charterbase.sources.progress import pending_ids as pending

    lines = _t(spark, root, "progress_lines")
    start, end = done_span(lines, "MO")
    cand = make(spark, _profiles(spark, root), "MO", start, end)
    return pending(cand, lines, "MO")


# --- backfills ------------------------------------------------------------------

def _output(spark, name):
    """Where a backfill writes its outcomes, records and progress: a new folder beside the checkpoints."""
    from charterbase.session import scratch_path

    return scratch_path(spark, name)


def pa_backfill(spark, root, start=None, end=None):
    from charterbase.plans.backfills import pa_backfill as run

    start, end = _span(spark, root, "PA", start, end)
    return run(spark, _parsed(spark, root, ("pa",)), _profiles(spark, root), start, end, out_root=_output(spark, "pa-backfill"))


def ny_backfill(spark, root, start=None, end=None):
    from charterbase.plans.backfills import ny_backfill as run

    start, end = _span(spark, root, "NY", start, end)
    return run(spark, _cap(spark, root), _profiles(spark, root), start, end, out_root=_output(spark, "ny-backfill"))


def oh_backfill(spark, root, start=None, end=None):
    from charterbase.plans.backfills import oh_backfill as run

    start, end = _span(spark, root, "OH", start, end)
    return run(spark, _cap(spark, root), _profiles(spark, root), start, end, out_root=_output(spark, "oh-backfill"))


def co_backfill(spark, root, start=None, end=None):
    from charterbase.plans.backfills import co_backfill as run

    start, end = _span(spark, root, "CO", start, end)
    return run(spark, _parsed(spark, root, ("co",)), _profiles(spark, root), start, end, out_root=_output(spark, "co-backfill"))


def de_backfill(spark, root, start=None, end=None):
    from charterbase.plans.backfills import de_backfill as run

    start, end = _span(spark, root, "DE", start, end)
    return run(spark, _parsed(spark, root, ("de",)), _profiles(spark, root), start, end, out_root=_output(spark, "de-backfill"))


def md_backfill(spark, root):
    from charterbase.plans.backfills import md_backfill as run

    return run(spark, _parsed(spark, root, ("md",)), out_root=_output(spark, "md-backfill"))


def mo_bulk_backfill(spark, root, start=None, end=None):
    """MO over the captured span."""
    from charterbase.plans.backfills import mo_bulk_backfill as run

    start, end = _span(spark, root, "MO", start, end)
    return run(spark, _cap(spark, root), _profiles(spark, root), start, end, out_root=_output(spark, "mo-bulk-backfill"))


def ms_backfill(spark, root, start=None, end=None):
    from charterbase.plans.backfills import ms_backfill as run

    start, end = _span(spark, root, "MS", start, end)
    return run(spark, _cap(spark, root), _profiles(spark, root), start, end, 100, out_root=_output(spark, "ms-backfill"))


def _ms_outcomes(spark, root, n: int = 100):
    from charterbase.plans.backfills import ms_outcomes

    start, end = _span(spark, root, "MS")
    return ms_outcomes(spark, _cap(spark, root), _profiles(spark, root), start, end, n), start, end


def progress_marks(spark, root):
    from charterbase.plans.backfills import progress_marks_from

    out, start, end = _ms_outcomes(spark, root)
    return progress_marks_from(out, spark, start, end, 100)


def shard_summary(spark, root):
    from charterbase.plans.backfills import shard_summary_from

    out, start, end = _ms_outcomes(spark, root)
    return shard_summary_from(out, spark, start, end, 100)


def wy_backfill(spark, root):
    """WY: every captured filing year, over the span of numbers captured for it."""
    from pyspark.sql import functions as F

    from charterbase.operators.ranges import expand_ranges
    from charterbase.plans.backfills import wy_backfill_keys

    cap = _cap(spark, root)
    keys = cap.filter("profile = 'wy'").select(
        F.regexp_extract("entity_key", "^([0-9]{4})-([0-9]+)$", 1).alias("year"),
        F.regexp_extract("entity_key", "^([0-9]{4})-([0-9]+)$", 2).cast("long").alias("n"),
    ).filter("year != ''")
    spans = keys.groupBy("year").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    cand = expand_ranges(spans, "lo", "hi", "n").select(
        F.format_string("%s-%09d", F.col("year"), F.col("n")).alias("entity_key"))
    return wy_backfill_keys(cap, cand, out_root=_output(spark, "wy-backfill"))


def ny_records(spark, root):
    from charterbase.plans.backfills import ny_records as run

    return run(_cap(spark, root))


def co_records(spark, root):
    from charterbase.plans.backfills import co_records as run

    return run(_parsed(spark, root, ("co",)))


def md_records(spark, root):
    from charterbase.plans.backfills import md_records as run

    return run(_parsed(spark, root, ("md",)))


# --- hits, records and provenance ---------------------------------------------

def first_hit(spark, root):
    from charterbase.operators.records import first_hit as run

    return run(_parsed(spark, root), _profiles(spark, root))


def join_hits_details(spark, root):
    from charterbase.operators.records import join_hits_details as run

    return run(_parsed(spark, root), _profiles(spark, root))


def filter_valid_records(spark, root):
    from charterbase.operators.records import filter_valid_records as run

    return run(_parsed(spark, root))


def fold_label_values(spark, root):
    """Field maps folded from the WY general label/value pairs."""
    from charterbase.operators.records import fold_label_values as run

    return run(wy.wy_general(_cap(spark, root)))


def latest_per_day(spark, root):
    from charterbase.operators.records import latest_per_day as run

    return run(_cap(spark, root))


def add_source_urls(spark, root):
    from charterbase.operators.records import add_source_urls as run

    return run(_parsed(spark, root, ("pa", "oh", "de", "mo_lookup")))


def clean_columns(spark, root):
    """Raw text of PA, DE and OH extractions, cleaned by each profile's variant."""
    from charterbase.operators.records import clean_raw_columns

    return clean_raw_columns(_parsed(spark, root))


def project_paths(spark, root):
    """OH entity fields read by nested path, with casts and defaults."""
    from charterbase.operators.records import OH_SPECS
    from charterbase.operators.records import project_paths as run

    return run(_cap(spark, root), "oh", "detail", OH_SPECS)


def quarantine_pages(spark, root):
    """Unusable WY pages, written to a quarantine dataset partitioned by step and read back from it."""
    from charterbase.operators.records import quarantine_pages as run
    from charterbase.operators.records import write_quarantine
    from charterbase.session import scratch_path

    rejects = run(_cap(spark, root))
    path = scratch_path(spark, "quarantine")
    write_quarantine(rejects, path)
    return spark.read.schema(rejects.schema).parquet(path).select(rejects.columns)


def read_captures(spark, root):
    """The captures table under its declared schema, one row per log row."""
    return tables.read_captures_table(spark, root)


# --- lookups ----------------------------------------------------------------------

def route_by_state(spark, root):
    from charterbase.operators.lookups import route_by_state as run

    return run(_t(spark, root, "lookup_requests"), _profiles(spark, root))


def lookup_demand(spark, root, k: int = 10):
    from charterbase.operators.lookups import lookup_demand as run

    return run(_t(spark, root, "lookup_requests"), k)


def registry_lookups(spark, root):
    from charterbase.operators.lookups import registry_lookups as run

    return run(_t(spark, root, "lookup_requests"), _parsed(spark, root), _profiles(spark, root))


def assemble_records(spark, root):
    """Every profile's records, serialised under the registries' own labels."""
    from charterbase.plans.records import assemble_records as run

    return run(_parsed(spark, root))


# --- snapshots and shard files ----------------------------------------------------

def snapshot_versions(spark, root):
    from charterbase.sources.snapshots import snapshot_versions as run

    return run(_t(spark, root, "snapshot_objects"))


def snapshot_changes(spark, root):
    from charterbase.sources.snapshots import snapshot_changes, snapshot_versions

    return snapshot_changes(snapshot_versions(_t(spark, root, "snapshot_objects")))


def snapshot_refresh(spark, root):
    """New NY, OH and PA records merged into the daily archive, which is written; where each object comes from."""
    from charterbase.plans.daily import daily_records
    from charterbase.session import scratch_path
    from charterbase.sources.sinks import stored, write_objects
    from charterbase.sources.snapshots import merge_snapshots

    records = daily_records(_parsed(spark, root, ("ny", "oh", "pa")))
    merged = stored(merge_snapshots(_t(spark, root, "snapshot_objects"), records), "merged-snapshots")
    write_objects(merged, scratch_path(spark, "snapshot-archive"))
    return merged.filter("state is not null").select("state", "snapshot_date", "id", "origin", "capture_id")


def union_shards(spark, root):
    from charterbase.sources.shards import union_shards as run

    return run(_t(spark, root, "shard_lines"))


def ms_merge_shards(spark, root):
    """The MS shards merged in BusinessId order: written as one dataset in that order, and its ranks returned."""
    from charterbase.session import scratch_path
    from charterbase.sources.shards import compact_sorted, merge_shards

    ranked = merge_shards(_t(spark, root, "shard_lines"))
    compact_sorted(ranked, scratch_path(spark, "ms-merged"))
    return ranked.drop("line")


# --- streams ---------------------------------------------------------------------------

def _stream_of_table(spark, root, name, batches: int = 4):
    """A file stream over one stored table, which is a single file or a folder of part files.

    Every batch has fixed costs and may read again what earlier ones stored, so a table with more files comes in larger
    batches, not in more than ``batches``.
    """
    from charterbase.schemas import TABLES

    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    count = files.getContentSummary(path).getFileCount()
    stream = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", max(1, -(-count // batches)))
    if files.getFileStatus(path).isDirectory():
        return stream.parquet(f"{root}/{name}.parquet")
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_lookups(spark, root):
    """Lookup requests answered as a stream against stored per-key answers; returns the answers written."""
    from charterbase.operators.joins import bounded_broadcast
    from charterbase.operators.lookups import MAX_PROFILE_ROWS, key_answers, lookup_profiles
    from charterbase.session import scratch_path
    from charterbase.streaming.jobs import latest_per_key, start_lookup_stream

    base = scratch_path(spark, "stream-lookups")
    profiles = _profiles(spark, root)
    names = [r["profile"] for r in lookup_profiles(profiles).select("profile").distinct().collect()]
    key_answers(_parsed(spark, root), names).write.parquet(f"{base}/answers")
    answers = spark.read.parquet(f"{base}/answers")
    routes = bounded_broadcast(lookup_profiles(profiles), MAX_PROFILE_ROWS)
    q = start_lookup_stream(_stream_of_table(spark, root, "lookup_requests"), routes, answers,
                            f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return latest_per_key(spark, f"{base}/out", ["request_id"])


def stream_ingest(spark, root):
    """Captures ingested as a stream, one kept attempt per request key; returns the kept table."""
    from charterbase.session import scratch_path
    from charterbase.streaming.jobs import latest_per_key, start_ingest_stream

    base = scratch_path(spark, "stream-ingest")
    q = start_ingest_stream(_stream_of_table(spark, root, "captures"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    from charterbase.schemas import REQUEST_KEY

    return latest_per_key(spark, f"{base}/out", REQUEST_KEY)


def stream_progress(spark, root, n: int = 100, files: int = 8):
    """MS outcomes replayed from their ledger as a stream into per-shard counts and resume points."""
    from charterbase.plans.backfills import write_outcome_ledger
    from charterbase.schemas import OUTCOME_LEDGER
    from charterbase.session import scratch_path
    from charterbase.streaming.jobs import latest_per_key, start_progress_stream

    out, _, _ = _ms_outcomes(spark, root, n)
    base = scratch_path(spark, "stream-progress")
    write_outcome_ledger(out, _cap(spark, root), "ms", f"{base}/ledger", files)
    stream = (spark.readStream.schema(OUTCOME_LEDGER).option("maxFilesPerTrigger", 1)
              .parquet(f"{base}/ledger"))
    q = start_progress_stream(stream, f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return latest_per_key(spark, f"{base}/out", ["shard"])


def stream_records(spark, root):
    """Captured pages turned into records as a stream, one current record per entity; returns the records written."""
    from charterbase.session import scratch_path
    from charterbase.streaming.jobs import latest_per_key
    from charterbase.streaming.records import ENTITY, start_record_stream

    base = scratch_path(spark, "stream-records")
    start_record_stream(_stream_of_table(spark, root, "captures"), base, f"{base}/checkpoint").awaitTermination()
    return latest_per_key(spark, f"{base}/records", ENTITY)


# --- entities across states ---------------------------------------------------------

def entity_directory(spark, root):
    """One typed row per state and entity, from its latest usable detail page."""
    from charterbase.operators.entities import entity_directory as run
    from charterbase.operators.records import join_hits_details as hits

    from charterbase.operators.attempts import pick_attempt
    from charterbase.operators.pages import with_usability

    cap = _parsed(spark, root)
    # pages are classified once; the attempt choice and the usable details both use it
    meta = with_usability(cap)
    # two hits may lead to one detail page; the name kept is the first in sort order
    names = hits(cap, _profiles(spark, root), pick_attempt(meta)).filter(F.col("hit_name").isNotNull()).groupBy(
        "detail_capture_id").agg(F.min("hit_name").alias("hit_name"))
    return run(cap, names, meta)


def entity_status_changes(spark, root):
    from charterbase.operators.entities import entity_status_changes as run

    return run(_parsed(spark, root))


def extract_pages(spark, root):
    """The declared-spec extractor run over every usable WY filing page."""
    from charterbase.operators.extract import WY_FILING_SPEC
    from charterbase.operators.extract import extract_pages as run
    from charterbase.plans.common import pages_of

    # copies of a log row yield identical rows; they are dropped after the parse, where rows are small
    pages = pages_of(_cap(spark, root), "wy", "detail")
    return run(pages, WY_FILING_SPEC).dropDuplicates(["capture_id", "item", "pos", "key"])


def officer_directory(spark, root):
    """People named on detail pages across registries, grouped by normalised name."""
    from charterbase.operators.people import latest_details, officer_directory as run, party_rows

    cap = _parsed(spark, root, ("al", "fl", "ms", "nc", "pa", "wy"))
    return run(party_rows(cap), latest_details(cap))


def filing_timeline(spark, root):
    """Every registry's filing rows with typed dates, from each entity's latest usable detail page."""
    from charterbase.operators.filings import filing_rows, filing_timeline as run
    from charterbase.operators.people import latest_details

    cap = _parsed(spark, root, ("al", "co", "fl", "md", "mo_bulk", "oh", "wy"))
    return run(filing_rows(cap), latest_details(cap, ("detail", "history")))


def _whole_log(spark, root):
    """Captures and recaptures as one log of parsed pages."""
    from charterbase.plans.page_pass import parsed_captures

    return parsed_captures(spark, root).unionByName(parsed_captures(spark, root, log="recaptures"))


def control_groups(spark, root):
    """Businesses that share officers, directly or through other businesses."""
    from charterbase.operators.insights import control_groups as run

    return run(_whole_log(spark, root))


def agent_load(spark, root):
    """Registered agents per state, ranked by how many entities name them."""
    from charterbase.operators.insights import agent_load as run

    return run(_whole_log(spark, root))


def field_coverage(spark, root):
    """How many detail pages still yield each registry's fields, by month."""
    from charterbase.operators.insights import field_coverage as run

    return run(_parsed(spark, root))


def lookup_latency(spark, root):
    """The time between each lookup request and the fetch of the capture that answered it."""
    from charterbase.operators.freshness import lookup_latency as run

    return run(_t(spark, root, "lookup_requests"), _parsed(spark, root), _profiles(spark, root))


def skipped_ids(spark, root):
    """IDs that checkpoint files count as finished although no usable page was captured for them."""
    from charterbase.operators.skipped import captured_outcomes
    from charterbase.operators.skipped import skipped_ids as run

    outcomes = captured_outcomes(spark, _parsed(spark, root, ("co", "oh", "ms", "mo_bulk")), _profiles(spark, root))
    return run(_t(spark, root, "progress_lines"), outcomes)


def entity_history(spark, root):
    """The periods in which each entity had the same status and registered agent."""
    from charterbase.operators.histories import entity_history as run

    return run(_whole_log(spark, root))


def name_index(spark, root):
    """Every current, former and assumed name of each business, by its letters and digits."""
    from charterbase.operators.histories import name_index as run

    return run(_whole_log(spark, root))


def site_outages(spark, root):
    """Stretches in which a registry's site answered no request."""
    from charterbase.operators.histories import site_outages as run

    return run(_whole_log(spark, root))
