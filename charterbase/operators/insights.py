"""Questions about the whole log: companies under common control, busy agents, and fields that pages stopped showing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charterbase.functions.text import utc_day
from charterbase.operators.components import connected
from charterbase.operators.joins import SIDE_TABLE_ROWS, bounded_broadcast, skew_safe_join
from charterbase.operators.page_values import (FIXED_FIELDS, detail_log, filled, labelled_values, named_people,
                                               registered_agents)
from charterbase.sources.sinks import stored


def letters_and_digits(text: Column) -> Column:
    """A text's letters and digits in lower case, for comparing spellings."""
    return F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]", "")


def control_groups(captures: DataFrame) -> DataFrame:
    """Entities that share people, directly or through other entities: profile, entity_key, group_key, entities.

    People are the same when name and address agree in their letters and digits.  Only groups of two entities or more
    are returned; ``group_key`` is the smallest 'profile/entity_key' of the group.
    """
    name, address = letters_and_digits(F.col("name")), letters_and_digits(F.col("address"))
    people = named_people(captures).select("capture_id", name.alias("name"), address.alias("address")).filter(
        "name <> '' and address <> ''")
    node = F.concat_ws("/", "profile", "entity_key")
    listed = stored(people.join(detail_log(captures, "profile", "entity_key"), "capture_id").select(
        F.sha2(F.concat_ws("/", "name", "address"), 256).alias("person"), node.alias("entity")).distinct(), "people")
    # one link from each entity to the first one of the same person is enough, however many share them
    first = listed.groupBy("person").agg(F.min("entity").alias("b"))
    links = skew_safe_join(listed, first, ["person"], "inner", salt_source="entity")
    groups = connected(links.select(F.col("entity").alias("a"), "b"))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("entities"))
    part = F.split("node", "/", 2)
    return groups.join(sizes, "root").select(part[0].alias("profile"), part[1].alias("entity_key"),
                                             F.col("root").alias("group_key"), "entities")


def agent_load(captures: DataFrame) -> DataFrame:
    """Registered agents ranked by the entities that name them on their latest page: state, agent, entities, rank.

    Agents with equally many entities share a rank.  Ranks come from the numbers that occur in a state, of which there
    are few, so that a state with very many agents is never sorted in one task.
    """
    pages = registered_agents(captures).join(detail_log(captures, "state", "profile", "entity_key", "fetched_at"), "capture_id")
    latest = pages.groupBy("profile", "entity_key").agg(
        F.max(F.struct("fetched_at", "capture_id", "state", "agent")).alias("last"))
    load = latest.groupBy("last.state", "last.agent").agg(F.count(F.lit(1)).alias("entities"))
    load = stored(load, "agent-load")
    numbers = load.groupBy("state", "entities").agg(F.count(F.lit(1)).alias("agents"))
    above = Window.partitionBy("state").orderBy(F.desc("entities")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = numbers.select("state", "entities", (F.coalesce(F.sum("agents").over(above), F.lit(0)) + 1).alias("rank"))
    return load.join(bounded_broadcast(ranks, 100 * SIDE_TABLE_ROWS), ["state", "entities"]).select(
        "state", "agent", "entities", "rank")


def field_coverage(captures: DataFrame) -> DataFrame:
    """How many detail pages still yield each field: profile, field, month, pages, filled.

    A field that a registry showed in any month has a row for all months with pages, so one that vanished shows 0.
    NY documents are kept whole and have no fields.
    """
    month = F.trunc(utc_day("fetched_at"), "month")
    pages = detail_log(captures.filter("profile <> 'ny'"), "profile", "fetched_at").select(
        "capture_id", "profile", month.alias("month"))
    months = pages.groupBy("profile", "month").agg(F.count(F.lit(1)).alias("pages"))
    seen = labelled_values(captures).filter("field is not null").groupBy("capture_id", "field").agg(
        F.max(filled("value").cast("int")).alias("found"))
    counts = stored(seen.join(pages, "capture_id").groupBy("profile", "field", "month").agg(
        F.sum("found").alias("filled")), "field-counts")
    fixed = captures.sparkSession.createDataFrame(
        [(profile, field) for profile, names in FIXED_FIELDS.items() for field in names], "profile string, field string")
    fields = counts.select("profile", "field").union(fixed).distinct()
    return months.join(fields, "profile").join(counts, ["profile", "field", "month"], "left").select(
        "profile", "field", "month", "pages", F.coalesce("filled", F.lit(0)).cast("long").alias("filled"))
