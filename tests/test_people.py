"""The cross-registry people table, against a plain Python grouping of made-up party rows."""

from __future__ import annotations

import re

from charterbase.operators.people import officer_directory

# made-up people; one agent serves entities in two states under three spellings,
# one party sits on a page that is not its entity's latest, one name is blank
PARTIES = [
    (1, "President", "Jo  Doe", "1 Main St"), (1, "Registered Agent", "Acme Agents, Inc.", None),
    (2, "Director", "ACME AGENTS INC", "2 Oak"), (2, "Treasurer", "jo doe", None),
    (3, "Manager", "Acme Agents Inc", None), (3, " ", "   ", None),
    (4, "Member", "Stale Person", None),
]
DETAILS = [(1, "FL", "F1"), (2, "NC", "N1"), (3, "NC", "N2")]


def brute(parties, details):
    where = {c: (s, k) for c, s, k in details}
    groups = {}
    for cid, role, name, _ in parties:
        if cid not in where:
            continue
        key = " ".join(re.sub("[.,'’\"]", "", name.upper()).split())
        if not key:
            continue
        g = groups.setdefault(key, {"names": set(), "ents": set(), "roles": set()})
        g["names"].add(" ".join(name.split()))
        g["ents"].add(where[cid])
        if role.strip():
            g["roles"].add(" ".join(role.split()))
    return {k: (min(g["names"]), len(g["ents"]), len({s for s, _ in g["ents"]}),
                sorted({s for s, _ in g["ents"]}), sorted(g["roles"])) for k, g in groups.items()}


def test_directory_groups_spellings(spark):
    parties = spark.createDataFrame(PARTIES, "capture_id long, role string, name string, address string")
    details = spark.createDataFrame(DETAILS, "capture_id long, state string, entity_key string")
    got = {r["name_key"]: (r["name"], r["n_entities"], r["n_states"], r["states"], r["roles"])
           for r in officer_directory(parties, details).collect()}
    assert got == brute(PARTIES, DETAILS)
    assert got["ACME AGENTS INC"][1:3] == (3, 2)
