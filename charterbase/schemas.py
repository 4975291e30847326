"""Declared schemas of the input tables.  Inputs are always read with these, never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CAPTURES = StructType(
    [
        StructField("capture_id", LongType()),
        StructField("run_id", StringType()),
        StructField("profile", StringType()),
        StructField("state", StringType()),
        StructField("entity_key", StringType()),
        StructField("step", StringType()),
        StructField("ref", StringType()),
        StructField("attempt", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("url", StringType()),
        StructField("http_status", IntegerType()),
        StructField("error_kind", StringType()),
        StructField("retry_after_s", IntegerType()),
        StructField("body", StringType()),
    ]
)

LOOKUP_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("state", StringType()),
        StructField("entity_key", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

SNAPSHOT_OBJECTS = StructType(
    [StructField("path", StringType()), StructField("content", BinaryType())]
)

REGISTRY_PROFILES = StructType(
    [
        StructField("state", StringType()),
        StructField("family", StringType()),
        StructField("profile", StringType()),
        StructField("id_start", LongType()),
        StructField("id_end", LongType()),
        StructField("end_inclusive", BooleanType()),
    ]
)

RETRY_POLICIES = StructType(
    [
        StructField("profile", StringType()),
        StructField("max_attempts", IntegerType()),
        StructField("final_statuses", ArrayType(IntegerType())),
        StructField("retry_statuses", ArrayType(IntegerType())),
        StructField("wait_s", DoubleType()),
        StructField("growth", DoubleType()),
        StructField("cap_s", DoubleType()),
        StructField("honours_retry_after", BooleanType()),
        StructField("uncounted_status", IntegerType()),
        StructField("uncounted_wait_s", DoubleType()),
        StructField("blocked_statuses", ArrayType(IntegerType())),
        StructField("final_errors", ArrayType(StringType())),
    ]
)

TABLES = {
    "captures": CAPTURES,
    "recaptures": CAPTURES,
    "lookup_requests": LOOKUP_REQUESTS,
    "progress_lines": LINES,
    "shard_lines": LINES,
    "snapshot_objects": SNAPSHOT_OBJECTS,
    "registry_profiles": REGISTRY_PROFILES,
    "retry_policies": RETRY_POLICIES,
}

# The fourteen record shapes the registries produce.
PROFILES = (
    "al", "ca", "co", "de", "fl", "md", "mo_bulk", "mo_lookup",
    "ms", "nc", "ny", "oh", "pa", "wy",
)

# The page types a request fetches.

# Columns that identify one request: all attempts of it share them.
REQUEST_KEY = ["run_id", "profile", "entity_key", "step", "ref"]

# The outcome ledger a backfill appends as candidates finish: one row per candidate.
OUTCOME_LEDGER = StructType(
    [
        StructField("id", LongType()),
        StructField("entity_key", StringType()),
        StructField("shard", IntegerType()),
        StructField("shard_start", LongType()),
        StructField("shard_end", LongType()),
        StructField("outcome", StringType()),
        StructField("finished_at", TimestampType()),
    ]
)
