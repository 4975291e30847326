"""Text cleaning as Catalyst expressions, plus the matching per-value Python helpers.

The registries' cleaners collapse every run of Unicode white space to one space and
trim.  Java's ``\\s`` misses most Unicode spaces, so the class below spells out the
29 characters Python's ``str.split()`` treats as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white space: \s, \x0B, the information separators \x1C-\x1F, NEL and
# every Unicode space, line and paragraph separator.
WS = "[\\s\\x0B\\x1C-\\x1F\\x85\\p{Z}]"

# Characters each profile's cleaner deletes before collapsing white space.
DELETE_BY_PROFILE = {
    "al": "", "ca": "", "de": "", "wy": "",
    "nc": "\r", "ny": "\r", "pa": "\r",
    "mo_bulk": "\t\r", "mo_lookup": "\t\r",
    "md": "\x00",
    "ms": "", "oh": "\r", "co": "", "fl": "",
}


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squash(c) -> Column:
    """Collapse white-space runs to one space and trim the ends."""
    c = col_of(c)
    return F.regexp_replace(F.regexp_replace(c, WS + "+", " "), "^ | $", "")


def trim_ws(c) -> Column:
    """Trim Unicode white space at both ends, keeping inner white space."""
    return F.regexp_replace(col_of(c), "^" + WS + "+|" + WS + "+$", "")


def delete_chars(c, chars: str) -> Column:
    c = col_of(c)
    if not chars:
        return c
    return F.translate(c, chars, "")


def utc_day(c) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(col_of(c)) / F.lit(86_400_000_000))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def clean_value(c, profile: str) -> Column:
    """One profile's cleaner: delete its characters, then squash.

    ``ms`` turns null into ""; elsewhere null stays null.
    """
    c = col_of(c)
    out = squash(delete_chars(c, "\r" if profile == "oh" else DELETE_BY_PROFILE.get(profile, "")))
    if profile == "ms":
        out = F.coalesce(out, F.lit(""))
    return out


def clean_by_profile(value, profile) -> Column:
    """Clean ``value`` with the variant picked by the ``profile`` column, row by row."""
    value, profile = col_of(value), col_of(profile)
    expr = None
    for name in sorted(DELETE_BY_PROFILE):
        branch = clean_value(value, name)
        expr = F.when(profile == name, branch) if expr is None else expr.when(profile == name, branch)
    return expr.otherwise(squash(value))


def strip_trailing_colons(c) -> Column:
    return F.regexp_replace(col_of(c), ":+$", "")


# Per-value helpers used inside page parsing on executors.

def py_squash(s):
    return None if s is None else " ".join(s.split())


def py_tight(nodes) -> str:
    return "".join(t.strip() for t in nodes)
