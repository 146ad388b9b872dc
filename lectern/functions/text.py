"""String helpers shared by search, browse and linkage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_segment(c: Column | str, sep: str = ", ") -> Column:
    """The part of a joined value before the first ``sep`` (the whole value if none)."""
    return F.substring_index(_col(c), sep, 1)


def like_pattern(token: str) -> str:
    """``%token%`` for a case-insensitive substring match.

    ``%`` and ``_`` inside the token stay wildcards; a backslash is doubled so
    that it matches itself instead of escaping the next character.
    """
    return "%" + token.replace("\\", "\\\\") + "%"


def contains_ci(c: Column | str, token: str) -> Column:
    """True when the value contains ``token`` ignoring case; null for a null value."""
    return _col(c).ilike(like_pattern(token))


def split_list(c: Column | str, sep: str = ", ") -> Column:
    """Split a joined value into an array; null and '' give null (no pieces)."""
    c = _col(c)
    return F.split(F.nullif(c, F.lit("")), sep)


def query_words(query: str) -> list[str]:
    """Words of a search query: trimmed, split on single spaces, empty pieces dropped."""
    return [w for w in query.strip().split(" ") if w != ""]


def leading_integer(c: Column | str) -> Column:
    """The run of digits at the start of a value as a long, or null."""
    digits = F.regexp_extract(_col(c), r"^[0-9]+", 0)
    return digits.try_cast("long")


def first_id(c: Column | str) -> Column:
    """The integer before the first ', ' of a joined id list, null if not a number."""
    return to_long(first_segment(c))


def to_long(c: Column) -> Column:
    """A string of decimal digits (optionally signed) as a long, else null."""
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("long"))
