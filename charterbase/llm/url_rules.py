"""Allow and block rules for web addresses, matched by hashed host-suffix and path-prefix expressions.

Each address is expanded into the expressions that a rule could have: its host and parent domains, each with the
starts of its path.  Expressions meet rules by an equi-join on a short digest prefix; the full digest then confirms
the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
PREFIX = 8  # hexadecimal digits joined on
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The verdicts for `pages` as plain SQL: every address against every rule.
VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
  ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parts AS (SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
split AS (SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz') AS host,
  regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM parts)
SELECT s.page_id, s.host, s.path,
  (SELECT r.host || r.path FROM rules r WHERE (s.host = r.host OR ends_with(s.host, '.' || r.host))
    AND starts_with(s.path, r.path) ORDER BY length(r.host || r.path) DESC LIMIT 1) AS rule,
  coalesce((SELECT r.verdict FROM rules r WHERE (s.host = r.host OR ends_with(s.host, '.' || r.host))
    AND starts_with(s.path, r.path) ORDER BY length(r.host || r.path) DESC LIMIT 1), 'allow') AS verdict
FROM split s
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty where it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """Rules given as (verdict, host, path) tuples, as a table."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule`` and ``verdict``.

    pages: ``url`` and any other columns (except those four, which are replaced).  rules: ``verdict, host, path``, any
    number of rows.  A rule fits its host and all subdomains where the path starts with the rule's; the longest rule
    wins, then the one with the longer host, then ``block``.  Pages that no rule fits get ``otherwise``; so do null,
    empty and malformed addresses, whose host and path are empty.  Each distinct address is judged once, so repeated
    rows get equal verdicts.
    """
    host, path = host_and_path(F.col("url"))
    rest = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    given = pages.select(F.struct(*rest).alias("row"), host.alias("host"), path.alias("path"))
    digest = F.sha2(F.concat("expression").cast("binary"), 256)
    known = (rules.select("verdict", F.concat("host", F.lit("\n"), "path").alias("expression"), F.concat("host", "path")
                          .alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"),
                          F.size(F.split("host", r"\.")).alias("labels"))
             .withColumn("digest", digest).drop("expression").withColumn("short", F.substring("digest", 1, PREFIX)))
    # only shapes that some rule has are worth expanding: so many host labels, so many characters of path
    shapes = known.groupBy("labels").agg(F.collect_set("path_length").alias("lengths"))
    address = given.filter("host <> ''").select("host", "path").distinct().withColumn("parts", F.split("host", r"\."))
    expanded = (address.withColumn("labels", F.explode(F.sequence(F.lit(1), F.size("parts"))))
                .join(shapes, "labels")
                .withColumn("length", F.explode("lengths")).filter("length <= length(path)")
                .select("host", "path", F.concat(F.array_join(F.expr("slice(parts, -labels, labels)"), "."),
                                                 F.lit("\n"), F.expr("substring(path, 1, length)")).alias("expression"))
                .withColumn("digest", digest).drop("expression").withColumn("short", F.substring("digest", 1, PREFIX)))
    found = expanded.join(known.withColumnRenamed("digest", "full"), "short").filter("digest = full")
    best = found.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct(
        F.length("rule"), "host_length", F.when(F.col("verdict") == "block", 1).otherwise(0))).alias("best"))
    return given.join(best, ["host", "path"], "left").select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
