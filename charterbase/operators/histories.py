"""What the log shows over time: an entity's status and agent, all names it has had, and outages of a registry's site.

One entity or state may hold a large share of all rows.  Rows are therefore put in order within stretches of time, and
only one row or a few per stretch are compared across the whole time.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charterbase.operators.insights import letters_and_digits
from charterbase.operators.joins import skew_safe_join
from charterbase.operators.page_values import (assumed_names, current_names, detail_log, former_names, registered_agents,
                                               statuses)
from charterbase.operators.pages import with_usability
from charterbase.sources.sinks import stored

STRETCH = 3600  # seconds
KINDS = ("current", "former", "assumed")


def _stretch() -> Column:
    return F.floor(F.unix_micros("fetched_at") / (STRETCH * 1_000_000)).alias("part")


def entity_history(captures: DataFrame) -> DataFrame:
    """The periods in which an entity's pages showed the same status and registered agent.

    One row per profile, entity_key and period (from 1): valid_from, valid_to (null for the last), status, agent and the
    number of pages.  Pages that give neither don't count; a page that lacks one of them differs from one that has it.
    """
    keys, facts = ["profile", "entity_key"], ["status", "agent"]
    values = statuses(captures).unionByName(registered_agents(captures), allowMissingColumns=True).groupBy(
        "capture_id").agg(*[F.max(c).alias(c) for c in facts])
    pages = values.join(detail_log(captures, *keys, "fetched_at"), "capture_id").withColumn("part", _stretch())

    def numbered(rows: DataFrame, order: Window, name: str) -> DataFrame:
        """``rows`` with the number of the unbroken run of equal facts that each belongs to."""
        same = F.lag(F.struct(*facts)).over(order).eqNullSafe(F.struct(*facts))
        return rows.withColumn("new", (~same).cast("int")).withColumn(name, F.sum("new").over(order).cast("int")).drop("new")

    runs = numbered(pages, Window.partitionBy(*keys, "part").orderBy("fetched_at", "capture_id"), "run").groupBy(
        *keys, "part", "run", *facts).agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("pages"))
    periods = numbered(runs, Window.partitionBy(*keys).orderBy("part", "run"), "period").groupBy(
        *keys, "period", *facts).agg(F.min("valid_from").alias("valid_from"), F.sum("pages").alias("pages"))
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("period"))
    return periods.select(*keys, "period", "valid_from", following.alias("valid_to"), *facts, "pages")


@cache
def accented_letters() -> tuple[str, str]:
    """All characters that Unicode composes of one character and accents, and the characters without them."""
    pairs = []
    for char in map(chr, range(0xC0, sys.maxunicode + 1)):
        bare = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.combining(c)]
        if len(bare) == 1 and bare[0] != char:
            pairs.append((char, bare[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def search_name(name: Column) -> Column:
    """A name's letters and digits in lower case and without accents."""
    return letters_and_digits(F.translate(name, *accented_letters()))


def name_index(captures: DataFrame) -> DataFrame:
    """Every name that an entity has had: profile, entity_key, search_name, kind, name, entities.

    A name is current if the latest page that names the entity shows it, else former; assumed names are those under which
    it does business besides.  ``entities`` counts all entities that have the name, whatever its kind.
    """
    keys = ["profile", "entity_key", "search_name"]
    log = captures.filter("http_status = 200").select("capture_id", "profile", "entity_key", "fetched_at").dropDuplicates(
        ["capture_id"])

    def found(names: DataFrame) -> DataFrame:
        return names.withColumn("search_name", search_name(F.col("name"))).filter("search_name <> ''").join(log, "capture_id")

    shown = found(current_names(captures)).groupBy(*keys).agg(
        F.max(F.struct("fetched_at", "capture_id")).alias("last"), F.min("name").alias("name"))
    latest = F.max("last").over(Window.partitionBy("profile", "entity_key"))
    rank = F.when(F.col("last") == latest, 0).otherwise(1)
    ranked = shown.select(*keys, "name", rank.alias("rank"))
    for number, names in ((1, former_names(captures)), (2, assumed_names(captures))):
        ranked = ranked.unionByName(found(names).select(*keys, "name", F.lit(number).alias("rank")))
    index = stored(ranked.groupBy(*keys).agg(F.min(F.struct("rank", "name")).alias("best")), "names")
    counts = index.groupBy("search_name").agg(F.count(F.lit(1)).alias("entities"))
    kind = F.get(F.array(*map(F.lit, KINDS)), F.col("best.rank"))
    return skew_safe_join(index, counts, ["search_name"], "inner", salt_source="entity_key").select(
        *keys, kind.alias("kind"), "best.name", "entities")


def site_outages(captures: DataFrame) -> DataFrame:
    """Unbroken runs of attempts that a state's site did not answer, over all runs, profiles and steps.

    One row per outage: state, first_capture_id, started_at, ended_at (when the next attempt was answered; null if none
    was), attempts, refused (denied or challenged ones) and requests (distinct ones).  A page that was not found is an
    answer.
    """
    status = F.col("http_status")
    answered = F.coalesce((status == 404) | F.col("usable"), F.lit(False))
    refused = status.isin(403, 429) | ((status == 200) & F.coalesce(F.col("page_class") == "challenge", F.lit(False)))
    attempts = with_usability(captures).select(
        "state", "fetched_at", "capture_id", _stretch(), answered.alias("answered"), refused.alias("refused"),
        F.struct("run_id", "profile", "entity_key", "step", "ref").alias("request"))
    # an outage's attempts have equally many answered ones before them, and so has the answer that ends it
    earlier = Window.partitionBy("state").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = attempts.groupBy("state", "part").agg(F.count_if("answered").alias("n")).select(
        "state", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("state", "part").orderBy("fetched_at", "capture_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = attempts.withColumn("inside", F.coalesce(F.count_if("answered").over(within), F.lit(0))).join(
        parts, ["state", "part"]).withColumn("place", F.col("before") + F.col("inside"))
    failed = ~F.col("answered")
    outages = placed.groupBy("state", "place").agg(
        F.min(F.when(failed, F.struct("fetched_at", "capture_id"))).alias("first"),
        F.max(F.when(F.col("answered"), F.col("fetched_at"))).alias("ended_at"), F.count_if(failed).alias("attempts"),
        F.count_if(failed & F.col("refused")).alias("refused"),
        F.count_distinct(F.when(failed, F.col("request"))).alias("requests"))
    return outages.filter("attempts > 0").select(
        "state", F.col("first.capture_id").alias("first_capture_id"), F.col("first.fetched_at").alias("started_at"),
        "ended_at", "attempts", "refused", "requests")
