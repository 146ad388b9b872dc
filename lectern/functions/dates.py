"""Signed ISO date strings (``[-]YYYY-MM-DDT00:00:00Z``) split into parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_junk_date(c: Column) -> Column:
    """Extract values that are not dates: URIs, ``…2SPA`` and letter-led strings."""
    return c.startswith("http") | c.contains("2SPA") | c.rlike(r"^\p{L}")


def _int(part: Column) -> Column:
    return F.when(part.rlike(r"^[0-9]+$"), part.cast("int"))


def date_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """(year, month, day) of a date string; junk and null give nulls.

    Without a sign the parts are characters 1-4, 6-7 and 9-10; after a leading
    '-' they are 2-5, 7-8 and 10-11 and the year is negated. A part that is not
    a whole number is null.
    """
    c = F.col(c) if isinstance(c, str) else c
    bc = c.startswith("-")
    ok = ~is_junk_date(c)
    year = F.when(bc, -_int(F.substring(c, 2, 4))).otherwise(_int(F.substring(c, 1, 4)))
    month = F.when(bc, _int(F.substring(c, 7, 2))).otherwise(_int(F.substring(c, 6, 2)))
    day = F.when(bc, _int(F.substring(c, 10, 2))).otherwise(_int(F.substring(c, 9, 2)))
    return F.when(ok, year), F.when(ok, month), F.when(ok, day)


def with_date_parts(df, source: str, year: str, month: str, day: str):
    y, m, d = date_parts(source)
    return df.withColumn(year, y).withColumn(month, m).withColumn(day, d)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
