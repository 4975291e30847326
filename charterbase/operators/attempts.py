"""The attempt log: which attempt of a request to use, how each attempt ended, what to retry.

All of these work on capture metadata only; bodies are reduced to flags in the
scan, so the shuffles here move a few dozen bytes per attempt.  "Latest" and
"earliest" picks are ``min``/``max`` over structs in a ``groupBy`` so they
aggregate partially on the map side, which keeps a hot request key cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charterbase.operators.joins import SIDE_TABLE_ROWS, bounded_broadcast
from charterbase.operators.pages import is_blank, with_usability
from charterbase.schemas import REQUEST_KEY


def first_usable_attempt(captures: DataFrame) -> DataFrame:
    """Per request key, the earliest usable attempt; failing that, the last attempt.

    Earliest is by (fetched_at, capture_id), so late-arriving rows count by when
    they were fetched.  Last is by (attempt, fetched_at, capture_id).  Returns the
    request key, capture_id and usable.
    """
    meta = with_usability(captures)
    return pick_attempt(meta)


def pick_attempt(meta: DataFrame, usable_col: str = "usable") -> DataFrame:
    agg = meta.groupBy(*REQUEST_KEY).agg(
        F.min(F.when(F.col(usable_col), F.struct("fetched_at", "capture_id"))).alias("first_ok"),
        F.max(F.struct("attempt", "fetched_at", "capture_id")).alias("last"),
    )
    return agg.select(
        *REQUEST_KEY,
        F.coalesce(F.col("first_ok.capture_id"), F.col("last.capture_id")).alias("capture_id"),
        F.col("first_ok").isNotNull().alias("usable"),
    )


def _attempt_meta(captures: DataFrame) -> DataFrame:
    return captures.select(
        "capture_id", *[c for c in REQUEST_KEY], "attempt", "fetched_at", "http_status",
        "error_kind", "retry_after_s", is_blank("body").alias("blank"),
    ).dropDuplicates(["capture_id"])


def label_attempts(captures: DataFrame, policies: DataFrame) -> DataFrame:
    """Every distinct attempt with its policy columns, counted attempts and outcome."""
    meta = _attempt_meta(captures)
    pol = bounded_broadcast(policies, SIDE_TABLE_ROWS)  # one row per profile
    df = meta.join(pol, "profile", "left")
    ok = (F.col("http_status") == 200) & ~F.col("blank")
    # a 200 with a blank body is a failure without a status
    status = F.when(F.col("http_status") == 200, F.lit(None).cast("int")).otherwise(F.col("http_status"))
    uncounted = F.coalesce(status == F.col("uncounted_status"), F.lit(False))
    w = Window.partitionBy(*REQUEST_KEY).orderBy("attempt", "fetched_at", "capture_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = df.withColumn("status_", status).withColumn("uncounted_", uncounted).withColumn(
        "counted", F.sum(F.when(uncounted, 0).otherwise(1)).over(w)
    )

    def contains(arr, v):
        return F.coalesce(F.array_contains(arr, v), F.lit(False))

    not_retried = (F.size("retry_statuses") > 0) & (
        F.col("status_").isNull() | ~contains(F.col("retry_statuses"), F.col("status_"))
    )
    outcome = (
        F.when(ok, "ok")
        .when(contains(F.col("final_statuses"), F.col("status_")), "not_found")
        .when(contains(F.col("blocked_statuses"), F.col("status_")), "blocked")
        .when(contains(F.col("final_errors"), F.col("error_kind")), "failed")
        .when(not_retried, "failed")
        .when(F.col("counted") >= F.col("max_attempts"), "exhausted")
        .otherwise("retry")
    )
    return df.withColumn("outcome", outcome)


def classify_attempts(captures: DataFrame, policies: DataFrame) -> DataFrame:
    """Label each logged attempt ok, not_found, retry, blocked, failed or exhausted."""
    return label_attempts(captures, policies).select("capture_id", "outcome")


def retry_backlog(captures: DataFrame, policies: DataFrame) -> DataFrame:
    """Requests whose latest attempt should be retried, with the earliest allowed retry time."""
    df = label_attempts(captures, policies)
    wait = (
        F.when(F.col("honours_retry_after") & F.col("retry_after_s").isNotNull(),
               F.col("retry_after_s").cast("double"))
        .when(F.col("uncounted_"), F.col("uncounted_wait_s"))
        .otherwise(F.least(F.col("cap_s"), F.col("wait_s") * F.pow(F.col("growth"), F.col("counted") - 1)))
    )
    df = df.withColumn("wait_s_", wait)
    agg = df.groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("attempt", "fetched_at", "capture_id", "outcome", "wait_s_")).alias("last"),
        F.countDistinct("attempt").alias("attempts"),
    )
    due = F.timestamp_micros(
        F.unix_micros(F.col("last.fetched_at")) + (F.col("last.wait_s_") * 1_000_000).cast("long")
    )
    return agg.filter(F.col("last.outcome") == "retry").select(
        *REQUEST_KEY, F.col("attempts").cast("int").alias("attempts"), due.alias("due_at")
    )


OUTCOMES = ("ok", "retry", "blocked", "failed", "exhausted", "not_found")


def capture_health(captures: DataFrame, policies: DataFrame) -> DataFrame:
    """Fetch health per profile and UTC day: attempts, outcomes and unrecovered requests."""
    from charterbase.functions.text import utc_day

    df = label_attempts(captures, policies).withColumn("day", utc_day(F.col("fetched_at")))
    per_day = df.groupBy("profile", "day").agg(
        F.count("*").alias("attempts"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES],
    )
    per_req = df.groupBy(*REQUEST_KEY).agg(
        F.min(F.struct("fetched_at", "capture_id")).alias("first"),
        F.max((F.col("outcome") == "ok").cast("int")).alias("any_ok"),
    )
    reqs = per_req.groupBy("profile", utc_day(F.col("first.fetched_at")).alias("day")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("any_ok") == 0).alias("unrecovered"),
    )
    out = per_day.join(reqs, ["profile", "day"], "full")
    return out.select(
        "profile", "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("attempts",) + OUTCOMES + ("requests", "unrecovered")],
    )


# The same labels stated in SQL over the stored tables (an independent check of
# ``classify_attempts``): one row per capture_id with its outcome.
ATTEMPT_OUTCOMES_SQL = r"""
WITH a AS (
  SELECT DISTINCT capture_id, run_id, profile, entity_key, step, ref, attempt, fetched_at,
         http_status, error_kind, body
  FROM captures
), s AS (
  SELECT a.*, p.*,
         (http_status = 200 AND body IS NOT NULL AND regexp_matches(body, '[^\s\x0B\x1C-\x1F\x85\p{Z}]')) AS ok,
         CASE WHEN http_status = 200 THEN NULL ELSE http_status END AS st
  FROM a LEFT JOIN retry_policies p USING (profile)
), c AS (
  SELECT *,
         SUM(CASE WHEN st IS NOT NULL AND st = uncounted_status THEN 0 ELSE 1 END) OVER (
           PARTITION BY run_id, profile, entity_key, step, ref
           ORDER BY attempt, fetched_at, capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS counted
  FROM s
)
SELECT capture_id,
  CASE
    WHEN ok THEN 'ok'
    WHEN st IS NOT NULL AND list_contains(final_statuses, st) THEN 'not_found'
    WHEN st IS NOT NULL AND list_contains(blocked_statuses, st) THEN 'blocked'
    WHEN error_kind IS NOT NULL AND list_contains(final_errors, error_kind) THEN 'failed'
    WHEN len(retry_statuses) > 0 AND (st IS NULL OR NOT list_contains(retry_statuses, st)) THEN 'failed'
    WHEN counted >= max_attempts THEN 'exhausted'
    ELSE 'retry'
  END AS outcome
FROM c
"""
