"""Checkpoint files of the backfills, read from their stored lines.

Four layouts: a last finished ID (co), the next ID to do (oh), a JSON object
with ``last_id`` (ms) and a ledger of finished IDs, one per line (mo).  The
state and the shard bounds come from the file name ``STATE/progress_A_B``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.operators.ranges import digits_or_null, expand_ranges

NAME = "^([^/]+)/progress_([0-9]+)_([0-9]+)\\.(txt|json)$"


def progress_files(lines: DataFrame) -> DataFrame:
    """Distinct checkpoint lines with state, layout and shard bounds from the file name."""
    df = lines.dropDuplicates(["file_name", "line_no"]).filter(F.col("file_name").rlike(NAME))
    return df.select(
        "file_name", "line_no", "line",
        F.upper(F.regexp_extract("file_name", NAME, 1)).alias("state"),
        F.lower(F.regexp_extract("file_name", NAME, 1)).alias("folder"),
        F.regexp_extract("file_name", NAME, 2).cast("decimal(38,0)").cast("long").alias("shard_start"),
        F.regexp_extract("file_name", NAME, 3).cast("decimal(38,0)").cast("long").alias("shard_end"),
        F.regexp_extract("file_name", NAME, 4).alias("ext"),
    )


def read_progress(lines: DataFrame) -> DataFrame:
    """One progress table of last, next and done IDs per shard file."""
    df = progress_files(lines)
    keys = ["file_name", "state", "folder", "shard_start", "shard_end", "ext"]
    # co, oh and ms checkpoints are a line or two; only they are gathered per file
    per_file = df.filter(F.col("folder") != "mo").groupBy(*keys).agg(
        F.min_by("line", "line_no").alias("first_line"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
                     "\n").alias("text"),
    )
    last_id = F.from_json("text", "last_id long")["last_id"]
    single = per_file.select(
        "file_name", "state",
        F.when(F.col("folder") == "oh", "next").otherwise("last").alias("kind"),
        "shard_start", "shard_end",
        F.when(F.col("folder") == "ms", F.coalesce(last_id, F.col("shard_start") - 1))
        .when(F.col("folder") == "oh", F.coalesce(digits_or_null(F.col("first_line")), F.lit(1).cast("long")))
        .otherwise(digits_or_null(F.col("first_line")))
        .alias("id"),
    )
    done = df.filter(F.col("folder") == "mo").select(
        "file_name", "state", F.lit("done").alias("kind"), "shard_start", "shard_end",
        digits_or_null(F.col("line")).alias("id"),
    ).filter(F.col("id").isNotNull()).dropDuplicates(["file_name", "id"])
    return single.unionByName(done)


def distinct_completed(lines: DataFrame) -> DataFrame:
    """The set of finished IDs per state from the append-only done ledgers."""
    df = progress_files(lines).filter(F.col("folder") == "mo")
    ids = df.select("state", digits_or_null(F.col("line")).alias("id")).filter(F.col("id").isNotNull())
    return ids.groupBy("state", "id").agg(F.count("*").alias("n_lines"))


def resume_backfill(lines: DataFrame) -> DataFrame:
    """Candidate IDs each shard still has to process after a stop."""
    prog = read_progress(lines)
    # a done ledger without a valid line has finished nothing, so its whole shard is still to do
    ledgers = progress_files(lines).filter(F.col("folder") == "mo").select(
        "file_name", "state", F.lit("done").alias("kind"), "shard_start", "shard_end",
        F.lit(None).cast("long").alias("id")).distinct()
    shards = prog.select("file_name", "state", "kind", "shard_start", "shard_end", "id").union(ledgers).withColumn(
        "lo",
        F.when(F.col("kind") == "last", F.coalesce(F.col("id") + 1, F.col("shard_start")))
        .when(F.col("kind") == "next", F.col("id"))
        .otherwise(F.col("shard_start")),
    )
    one = shards.groupBy("file_name", "state", "kind", "shard_start", "shard_end").agg(F.min("lo").alias("lo"))
    one = one.withColumn("lo", F.greatest("lo", "shard_start"))
    cand = expand_ranges(one, "lo", "shard_end")
    done = prog.filter(F.col("kind") == "done").select("file_name", "id")
    return cand.join(done, ["file_name", "id"], "left_anti").select("state", "shard_start", "id")


def resume_ids(ids: DataFrame, checkpoints: DataFrame, bucket: int = 1 << 16) -> DataFrame:
    """Candidates still to do: past the checkpoint of the shard file whose range holds them.

    ``ids`` has ``state`` and ``id``; ``checkpoints`` is :func:`read_progress`
    output.  Kept are IDs ``>`` a last ID (all when it is null), ``>=`` a next ID,
    and IDs not in a done ledger; IDs outside every checkpointed shard of their
    state are kept too, since nothing recorded them.  Output: state, shard_start
    (null outside any shard), id.

    Matching an ID to the shard whose range holds it is a range join.  Both sides
    are keyed by (state, id div ``bucket``): a shard is listed once per bucket it
    overlaps, so the join is an equi-join on the bucket plus a range check, and
    no state's candidates meet in one task.
    """
    shards = checkpoints.groupBy("file_name", "state", "kind", "shard_start", "shard_end").agg(
        F.min(F.when(F.col("kind") == "last", F.coalesce(F.col("id") + 1, F.col("shard_start")))
              .when(F.col("kind") == "next", F.col("id"))
              .otherwise(F.col("shard_start"))).alias("lo"))
    b = F.lit(bucket).cast("long")
    shards = shards.withColumn("b", F.explode(F.sequence(F.floor(F.col("shard_start") / b).cast("long"),
                                                         F.floor(F.col("shard_end") / b).cast("long"))))
    cand = ids.select(F.upper(F.col("state")).alias("state"), "id").withColumn(
        "b", F.floor(F.col("id") / b).cast("long"))
    inside = F.col("c.id").between(F.col("s.shard_start"), F.col("s.shard_end"))
    joined = cand.alias("c").join(shards.alias("s"), (F.col("c.state") == F.col("s.state"))
                                  & (F.col("c.b") == F.col("s.b")) & inside, "left")
    joined = joined.select(F.col("c.state").alias("state"), F.col("c.id").alias("id"), "s.file_name",
                           "s.shard_start", "s.lo")
    past = joined.filter(F.col("file_name").isNull() | (F.col("id") >= F.col("lo")))
    done = checkpoints.filter(F.col("kind") == "done").select("file_name", "id")
    return past.join(done, ["file_name", "id"], "left_anti").select("state", "shard_start", "id")


def pending_ids(candidates: DataFrame, lines: DataFrame, state: str) -> DataFrame:
    """Candidates of ``state`` that are not in its done ledgers."""
    done = distinct_completed(lines).filter(F.col("state") == state.upper()).select("id")
    return candidates.join(done, "id", "left_anti").select("id")


def done_span(lines: DataFrame, state: str):
    """(first, last) ID covered by a state's ledger files, read from their names."""
    df = progress_files(lines).filter(F.col("state") == state.upper())
    row = df.agg(F.min("shard_start").alias("a"), F.max("shard_end").alias("b")).first()
    return row["a"], row["b"]



# ``read_progress`` stated in SQL over the stored lines.
CHECKPOINTS_SQL = """
WITH f AS (
  SELECT DISTINCT file_name, line_no, line,
         upper(regexp_extract(file_name, '^([^/]+)/progress_([0-9]+)_([0-9]+)\\.(txt|json)$', 1)) AS state,
         lower(regexp_extract(file_name, '^([^/]+)/progress_([0-9]+)_([0-9]+)\\.(txt|json)$', 1)) AS folder,
         CAST(regexp_extract(file_name, '^([^/]+)/progress_([0-9]+)_([0-9]+)\\.(txt|json)$', 2) AS BIGINT) AS shard_start,
         CAST(regexp_extract(file_name, '^([^/]+)/progress_([0-9]+)_([0-9]+)\\.(txt|json)$', 3) AS BIGINT) AS shard_end,
         regexp_replace(line, '^[\\s\\x0B\\x1C-\\x1F\\x85\\p{Z}]+|[\\s\\x0B\\x1C-\\x1F\\x85\\p{Z}]+$', '', 'g') AS t
  FROM progress_lines
  WHERE regexp_matches(file_name, '^([^/]+)/progress_([0-9]+)_([0-9]+)\\.(txt|json)$')
), files AS (
  SELECT file_name, state, folder, shard_start, shard_end,
         arg_min(t, line_no) AS first_t, string_agg(line, chr(10) ORDER BY line_no) AS body
  FROM f WHERE folder <> 'mo' GROUP BY ALL
)
SELECT file_name, state, CASE WHEN folder = 'oh' THEN 'next' ELSE 'last' END AS kind, shard_start, shard_end,
  CASE
    WHEN folder = 'ms' THEN
      CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                AND json_type(body, '$.last_id') IN ('UBIGINT', 'BIGINT')
           THEN CAST(json_extract(body, '$.last_id') AS BIGINT) ELSE shard_start - 1 END
    WHEN folder = 'oh' THEN coalesce(CASE WHEN regexp_matches(first_t, '^[0-9]+$') THEN TRY_CAST(first_t AS BIGINT) END, 1)
    ELSE CASE WHEN regexp_matches(first_t, '^[0-9]+$') THEN TRY_CAST(first_t AS BIGINT) END
  END AS id
FROM files
UNION ALL
SELECT DISTINCT file_name, state, 'done', shard_start, shard_end, CAST(t AS BIGINT)
FROM f WHERE folder = 'mo' AND regexp_matches(t, '^[0-9]+$')
"""

# ``distinct_completed`` stated in SQL over the stored lines.
DONE_IDS_SQL = """
WITH f AS (
  SELECT DISTINCT file_name, line_no, line FROM progress_lines
  WHERE regexp_matches(file_name, '^mo/progress_([0-9]+)_([0-9]+)\\.(txt|json)$')
), t AS (
  SELECT 'MO' AS state,
         regexp_replace(line, '^[\\s\\x0B\\x1C-\\x1F\\x85\\p{Z}]+|[\\s\\x0B\\x1C-\\x1F\\x85\\p{Z}]+$', '', 'g') AS v
  FROM f
)
SELECT state, CAST(v AS BIGINT) AS id, count(*) AS n_lines FROM t WHERE regexp_matches(v, '^[0-9]+$') GROUP BY 1, 2
"""
