"""The change-request log: retries removed, bodies parsed, routes typed.

Each row of ``api_requests`` is one change request received. Retried
requests are exact copies of an earlier row (same ``request_seq``), and a
small share of bodies were cut short in transit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = "__fields"
_BODY_MAPS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
_OBJECT_SHAPE = r"(?s)^\s*\{.*\}\s*$"


def dedupe_requests(api_requests: DataFrame) -> DataFrame:
    """One row per ``request_seq``; copies of a row share it, so any copy will do."""
    return api_requests.dropDuplicates(["request_seq"])


def parse_bodies(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantine): requests with their top-level body fields, and the rest.

    Fields are read as text: strings without quotes, numbers in decimal,
    booleans as 'true'/'false', JSON null as null and lists or objects as
    compact JSON. A body that is not one complete JSON object is quarantined;
    it is read as the only item of a list, so text after the object is noticed.
    """
    reqs = dedupe_requests(api_requests)
    items = F.when(F.col("body").rlike(_OBJECT_SHAPE), F.from_json(F.concat(F.lit("["), "body", F.lit("]")), _BODY_MAPS))
    with_fields = reqs.withColumn(FIELDS, F.when(F.size(items) == 1, items[0]))
    good = with_fields.filter(F.col(FIELDS).isNotNull())
    bad = with_fields.filter(F.col(FIELDS).isNull()).drop(FIELDS)
    return good, bad


def request_log_parse(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fields, quarantine): one row per top-level field of every parseable request."""
    good, bad = parse_bodies(api_requests)
    fields = good.select("request_seq", "request_ts", "route", "user_id", "hash",
                         F.explode(F.col(FIELDS)).alias("field", "value"))
    return fields, bad


def field(name: str) -> Column:
    return F.col(FIELDS).getItem(name)


def long_field(name: str) -> Column:
    return field(name).try_cast("long")


def bool_field(name: str) -> Column:
    v = field(name)
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def long_list_field(name: str) -> Column:
    return F.from_json(field(name), T.ArrayType(T.LongType()))


def route_changes(parsed: DataFrame, route: str, columns: dict[str, Column],
                  require_user: bool = True) -> DataFrame:
    """Typed change rows of one route: ``seq``, ``ts``, ``user_id`` and ``columns``."""
    rows = parsed.filter(F.col("route") == route)
    if require_user:
        rows = rows.filter(F.col("user_id").isNotNull())
    return rows.select(F.col("request_seq").alias("seq"), F.col("request_ts").alias("ts"), "user_id",
                       *[c.alias(n) for n, c in columns.items()])


REQUEST_LOG_PARSE_SQL = """
SELECT request_seq, request_ts, route, user_id, hash, k AS field,
  CASE json_type(j, '$."' || k || '"') WHEN 'VARCHAR' THEN json_extract_string(j, '$."' || k || '"')
       WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."' || k || '"') AS VARCHAR) END AS value
FROM (SELECT *, unnest(json_keys(j)) AS k FROM (
  SELECT DISTINCT request_seq, request_ts, route, user_id, hash, body, TRY_CAST(body AS JSON) AS j
  FROM api_requests) WHERE j IS NOT NULL AND json_type(j) = 'OBJECT')
"""
