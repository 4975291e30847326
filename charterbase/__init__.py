"""charterbase: Spark jobs over captured US state business-registry responses.

The library turns a table of stored registry responses (HTML, JSON and XML pages
fetched by backfills and one-ID lookups) into clean business records, child
tables, search hits, resumable progress and lookup answers.  Every job is a
DataFrame -> DataFrame function; page parsing runs on executors inside one
Arrow-batched pass per page type, everything else is Catalyst.
"""

__all__ = ["session", "schemas", "jobs"]
