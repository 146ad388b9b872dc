"""Knowledge-graph entity ids: full URI, bare ``Q<n>`` and query form ``' wd:Q<n>'``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of entity URIs in the extracts and catalogue.
ENTITY_PREFIX = "http://kg.example.net/entity/"
# Marker of the "unknown value" placeholder URIs.
UNKNOWN_MARKER = ".well-known/genid"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unknown(c: Column | str) -> Column:
    return _col(c).contains(UNKNOWN_MARKER)


def null_if_unknown(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.coalesce(is_unknown(c), F.lit(False)), c)


def bare_id(c: Column | str, prefix: str = ENTITY_PREFIX) -> Column:
    """``Q<n>`` when the value is ``prefix`` + ``Q<digits>``, else null."""
    c = _col(c)
    rest = F.substring(c, len(prefix) + 1, 1 << 30)
    ok = c.startswith(prefix) & rest.rlike(r"^Q[0-9]+$") & ~is_unknown(c)
    return F.when(ok, rest)


def query_form(c: Column | str, prefix: str = ENTITY_PREFIX) -> Column:
    """``' wd:Q<n>'`` for a well-formed entity URI, else null."""
    return F.concat(F.lit(" wd:"), bare_id(c, prefix))


def last_segment(c: Column | str, null_unknown: bool = False) -> Column:
    """The part after the last '/', optionally null for unknown-value URIs."""
    c = _col(c)
    seg = F.substring_index(c, "/", -1)
    return F.when(~is_unknown(c), seg) if null_unknown else seg
