"""One-ID lookups answered from captured responses, in batch.

A lookup request names a state and a key.  The state picks the registry's lookup
profile; the key is looked up in the captures of that profile.  The answer is an
envelope: ``success`` with the assembled record as JSON, or an error status with
a message.  The per-key answer is computed once for every captured key (a join
and a few aggregates over small metadata rows), then joined to the requests, so
a key asked a million times costs one row of work plus its share of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charterbase.functions.text import trim_ws
from charterbase.operators.joins import SIDE_TABLE_ROWS, bounded_broadcast, skew_safe_join

# Messages of the error envelopes, one per status.
MESSAGES = {
    "unknown_state": "no lookup registry for this state",
    "bad_input": "the entity key is empty",
    "not_captured": "no captured response for this key",
    "fetch_error": "no usable response was fetched",
    "parse_error": "the detail page did not yield a valid record",
}

# Profiles whose lookup starts with a search page whose hit leads to the detail page.
SEARCH_FIRST = ("ca", "de", "mo_lookup", "nc", "pa")

MAX_PROFILE_ROWS = SIDE_TABLE_ROWS


def lookup_profiles(profiles: DataFrame) -> DataFrame:
    """(state_lc, profile) of the lookup family, state lower-cased."""
    return profiles.filter(F.col("family") == "lookup").select(
        F.lower(F.col("state")).alias("state_lc"), "profile").dropDuplicates(["state_lc"])


def route_by_state(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each request's lookup profile by trimmed, lower-cased state; unknown states are rejects."""
    routes = bounded_broadcast(lookup_profiles(profiles), MAX_PROFILE_ROWS)
    req = requests.select("request_id", F.lower(trim_ws(F.col("state"))).alias("state_lc"))
    out = req.join(routes, "state_lc", "left")
    return out.select("request_id", "profile", F.col("profile").isNull().alias("rejected"))


def lookup_demand(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested keys per normalised state, ranked; ties by key ascending.

    The count is a partial aggregate, and the ``rank <= k`` filter over a
    row_number lets Spark cut each state's candidates to ``k`` per task before the
    window's shuffle, so a state with millions of keys stays cheap.
    """
    req = requests.select(
        F.upper(trim_ws(F.col("state"))).alias("state"),
        trim_ws(F.col("entity_key")).alias("entity_key"),
        "requested_at",
    ).filter(F.col("entity_key").isNotNull() & (F.col("entity_key") != ""))
    counts = req.groupBy("state", "entity_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    w = Window.partitionBy("state").orderBy(F.col("requests").desc(), F.col("entity_key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("state", "entity_key", "requests", "first_at", "last_at",
                         F.col("rank").cast("int").alias("rank"))


def key_answers(captures: DataFrame, lookup_profile_names) -> DataFrame:
    """One answer per captured (profile, entity_key) of the lookup profiles.

    Each run of a key is decided on its own: a search-first profile needs a usable
    search page; a matched hit then needs a usable detail page; a usable detail
    needs a valid record.  A usable search without a matching hit is a success
    with ``{}``.  The key's answer comes from its latest successful run, else its
    latest run.  Columns: profile, entity_key, status, data.
    """
    from charterbase.operators.attempts import first_usable_attempt
    from charterbase.operators.records import candidate_hits
    from charterbase.plans.records import assemble_records_flagged

    cap = captures.filter(F.col("profile").isin(*lookup_profile_names))
    run_key = ["run_id", "profile", "entity_key"]
    fua = first_usable_attempt(cap)
    runs = fua.groupBy(*run_key).agg(
        F.max(F.when(F.col("step") == "search", F.col("usable"))).alias("search_ok"),
        F.max(F.when(F.col("step") == "detail", F.col("usable"))).alias("detail_ok"),
    )
    last_seen = cap.groupBy(*run_key).agg(F.max("fetched_at").alias("seen_at"))

    usable_search = fua.filter((F.col("step") == "search") & F.col("usable")).select(*run_key, "capture_id")
    matched = usable_search.join(candidate_hits(cap).select("capture_id").distinct(), "capture_id", "left_semi") \
        .select(*run_key).distinct().withColumn("has_hit", F.lit(True))

    # For the lookup profiles a usable detail page yields a valid record exactly when
    # its record could be assembled (AL: a name; PA: a non-empty detail list; the
    # others: a parsed page) and AL found no role with fewer addresses than names,
    # so validity comes out of the same page passes that build the records.
    records = assemble_records_flagged(cap, fua, lookup_profile_names).select(
        *run_key, "record", (~F.col("parse_error")).alias("valid"))

    df = (runs.join(last_seen, run_key, "left").join(matched, run_key, "left")
          .join(records, run_key, "left"))
    search_first = F.col("profile").isin(*SEARCH_FIRST)
    search_ok = F.coalesce(F.col("search_ok"), F.lit(False))
    detail_ok = F.coalesce(F.col("detail_ok"), F.lit(False))
    has_hit = F.coalesce(F.col("has_hit"), F.lit(False))
    valid = F.coalesce(F.col("valid"), F.lit(False))
    status = (
        F.when(search_first & ~search_ok, "fetch_error")
        .when(search_first & ~has_hit, "success")
        .when(~detail_ok, "fetch_error")
        .when(~valid | F.col("record").isNull(), "parse_error")
        .otherwise("success")
    )
    data = F.when(search_first & search_ok & ~has_hit, F.lit("{}")).when(status == "success", F.col("record"))
    decided = df.select("profile", "entity_key", "seen_at", status.alias("status"), data.alias("data"))
    best = decided.groupBy("profile", "entity_key").agg(
        F.max(F.struct((F.col("status") == "success").alias("ok"), "seen_at", "status", "data")).alias("b"))
    return best.select("profile", "entity_key", F.col("b.status").alias("status"), F.col("b.data").alias("data"))


def registry_lookups(requests: DataFrame, captures: DataFrame, profiles: DataFrame,
                     answers: DataFrame | None = None) -> DataFrame:
    """One envelope per request: request_id, profile, success, status, message, data.

    ``answers`` (from :func:`key_answers`) may be passed in when it was computed and
    stored beforehand, as the streaming job does.
    """
    routes = bounded_broadcast(lookup_profiles(profiles), MAX_PROFILE_ROWS)
    if answers is None:
        names = [r["profile"] for r in lookup_profiles(profiles).select("profile").distinct().collect()]
        answers = key_answers(captures, names)
    return lookup_entities(requests, routes, answers)


def lookup_entities(requests: DataFrame, routes: DataFrame, answers: DataFrame) -> DataFrame:
    """Route requests, normalise keys and join them to the per-key answers.

    The join is many-to-one and the popular key may hold a large share of the
    requests, so hot keys are salted (``skew_safe_join``); AQE's skew splitting
    stays on as a second guard.
    """
    req = requests.select(
        "request_id",
        F.lower(trim_ws(F.col("state"))).alias("state_lc"),
        trim_ws(F.col("entity_key")).alias("entity_key"),
    ).join(routes, "state_lc", "left")
    joined = skew_safe_join(req, answers, ["profile", "entity_key"], "left", salt_source="request_id")
    blank_key = F.col("entity_key").isNull() | (F.col("entity_key") == "")
    status = (
        F.when(F.col("profile").isNull(), "unknown_state")
        .when(blank_key, "bad_input")
        .when(F.col("status").isNull(), "not_captured")
        .otherwise(F.col("status"))
    )
    message = F.create_map(*[x for k, v in MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    out = joined.select("request_id", "profile", status.alias("status"), "data")
    return out.select(
        "request_id", "profile", (F.col("status") == "success").alias("success"), "status",
        F.when(F.col("status") != "success", message[F.col("status")]).alias("message"),
        F.when(F.col("status") == "success", F.col("data")).alias("data"),
    )


# ``route_by_state`` stated in SQL over the stored tables.
ROUTED_REQUESTS_SQL = r"""
WITH r AS (
  SELECT lower(state) AS state_lc, min(profile) AS profile
  FROM registry_profiles WHERE family = 'lookup' GROUP BY 1
)
SELECT q.request_id, r.profile, r.profile IS NULL AS rejected
FROM lookup_requests q
LEFT JOIN r ON r.state_lc = lower(regexp_replace(q.state, '^[\s\x0B\x1C-\x1F\x85\p{Z}]+|[\s\x0B\x1C-\x1F\x85\p{Z}]+$', '', 'g'))
"""

# ``lookup_demand`` (k = 10) stated in SQL over the stored tables.
TOP_REQUESTED_KEYS_SQL = r"""
WITH n AS (
  SELECT upper(regexp_replace(state, '^[\s\x0B\x1C-\x1F\x85\p{Z}]+|[\s\x0B\x1C-\x1F\x85\p{Z}]+$', '', 'g')) AS state,
         regexp_replace(entity_key, '^[\s\x0B\x1C-\x1F\x85\p{Z}]+|[\s\x0B\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS entity_key,
         requested_at
  FROM lookup_requests
), c AS (
  SELECT state, entity_key, count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at
  FROM n WHERE entity_key IS NOT NULL AND entity_key <> '' GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY requests DESC, entity_key ASC) AS rank FROM c
)
SELECT state, entity_key, requests, first_at, last_at, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""
