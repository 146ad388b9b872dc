"""Set-valued rollups: distinct non-null values, sorted in binary order, joined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_set(c: Column | str, sep: str = ", ") -> Column:
    """Aggregate: distinct non-null values sorted by code point, joined by ``sep``.

    Null when the group has no non-null value (a plain ``array_join`` would give
    '', which would defeat a later ``coalesce``). ``collect_set`` combines
    partially on the map side, so a hot entity does not gather raw rows in one task.
    """
    s = F.collect_set(F.col(c) if isinstance(c, str) else c)
    return F.when(F.size(s) > 0, F.array_join(F.array_sort(s), sep))


def null_safe_max(c: Column | str) -> Column:
    return F.max(F.col(c) if isinstance(c, str) else c)
