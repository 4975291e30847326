"""How fresh the answers to lookups are: each request beside the capture that answered it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charterbase.functions.text import trim_ws

STRETCH = 3600  # seconds of one key's events that are put in order in one task


def nearest_event(asked: DataFrame, events: DataFrame, keys: list[str], stretch: int = STRETCH) -> DataFrame:
    """``asked`` with the event of its key that came last at or before it, else the first one after it.

    ``asked`` has ``keys``, ``id`` and ``at``; ``events`` has ``keys``, ``event`` and ``at``.  Added are ``event`` and
    ``event_at``, null where the key has no event.  Of events at the same time the highest ``event`` counts.

    Time is cut into stretches, and rows are put in order only within a key's stretch; what lies before and after comes
    from one summary row per stretch.  So a key that holds a large share of all rows is spread over many tasks.
    """
    part = F.floor(F.unix_micros("at") / (stretch * 1_000_000)).alias("part")
    before = F.struct("at", "event")
    after = F.struct(F.col("at"), (-F.col("event")).alias("minus"))
    summary = events.groupBy(*keys, part).agg(F.max(before).alias("last"), F.min(after).alias("first"))
    parts = summary.unionByName(asked.select(*keys, part).distinct(), allowMissingColumns=True).groupBy(*keys, "part").agg(
        F.max("last").alias("last"), F.min("first").alias("first"))
    order = Window.partitionBy(*keys).orderBy("part")
    parts = parts.select(*keys, "part",
                         F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                         F.min("first").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("later"))

    mixed = asked.select(*keys, part, "id", "at").unionByName(events.select(*keys, part, "event", "at"), allowMissingColumns=True)
    # at equal times events stand before requests in one direction, and behind them in the other
    own = F.when(F.col("event").isNotNull(), before)
    up = Window.partitionBy(*keys, "part").orderBy("at", F.col("event").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys, "part").orderBy(F.desc("at"), F.col("event").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    near = mixed.withColumn("before", F.max(own).over(up)).withColumn(
        "after", F.min(F.when(F.col("event").isNotNull(), after)).over(down)).filter("id is not null")
    near = near.join(parts, [*keys, "part"])
    past = F.coalesce("before", "earlier")
    future = F.coalesce("after", "later")
    return near.select(*keys, "id", "at", F.coalesce(past["event"], -future["minus"]).alias("event"),
                       F.coalesce(past["at"], future["at"]).alias("event_at"))


def lookup_latency(requests: DataFrame, captures: DataFrame, profiles: DataFrame) -> DataFrame:
    """Time between each request and the fetch of the capture that answered it: request_id, profile, capture_id, lag_s.

    A negative lag is the capture's age when the request came, a positive one the wait for it.  Detail pages answer
    when any value can be read from them; keys that were searched without a hit are answered by the search page.
    Requests that nothing answers keep their row with nulls.
    """
    from charterbase.operators.joins import bounded_broadcast
    from charterbase.operators.lookups import MAX_PROFILE_ROWS, key_answers, lookup_profiles
    from charterbase.operators.page_values import detail_log, telling_pages
    from charterbase.operators.pages import with_usability

    routes = lookup_profiles(profiles)
    names = [r.profile for r in routes.select("profile").distinct().collect()]
    own = captures.filter(F.col("profile").isin(names))
    columns = ["profile", "entity_key", "fetched_at"]
    pages = detail_log(own, *columns).join(telling_pages(own), "capture_id", "left_semi")
    unknown = key_answers(own, names).filter("data = '{}'").select("profile", "entity_key")
    searches = with_usability(own.filter("step = 'search'")).filter("usable").select("capture_id", *columns)
    events = pages.unionByName(searches.join(unknown, ["profile", "entity_key"], "left_semi")).select(
        "profile", "entity_key", F.col("capture_id").alias("event"), F.col("fetched_at").alias("at"))

    asked = requests.select(F.col("request_id").alias("id"), F.lower(trim_ws("state")).alias("state_lc"),
                            trim_ws("entity_key").alias("entity_key"), F.col("requested_at").alias("at")).join(
        bounded_broadcast(routes, MAX_PROFILE_ROWS), "state_lc", "left").drop("state_lc")
    routed = F.col("profile").isNotNull() & (F.coalesce("entity_key", F.lit("")) != "")
    found = nearest_event(asked.filter(routed), events, ["profile", "entity_key"])
    lag = (F.unix_micros("event_at") - F.unix_micros("at")) / 1_000_000
    answered = found.select(F.col("id").alias("request_id"), "profile", F.col("event").alias("capture_id"), lag.alias("lag_s"))
    rest = asked.filter(~routed).select(F.col("id").alias("request_id"), "profile")
    return answered.unionByName(rest, allowMissingColumns=True)
