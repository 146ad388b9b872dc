"""JSON record exports of results and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.session import new_snapshot_path
from lectern.sources.tables import Catalog, load_table

NULLS = ("null", "empty")


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text, with missing values as ''."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(f.name))
    return df.select(*cols)


def export_records(df: DataFrame, path: str, nulls: str = "null") -> int:
    """Write ``df`` as JSON records (one per row, every column present) and return the count.

    With ``nulls='null'`` a missing value is JSON null; with ``'empty'`` every
    value is written as text and a missing one as ''. The count is read back
    from the written files.
    """
    if nulls not in NULLS:
        raise ValueError(f"nulls must be one of {NULLS}")
    out = df if nulls == "null" else _as_text(df)
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.text(path).count()


def export_counts(spark: SparkSession, counts: dict[str, int], key: str = "table_name") -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"{key} string, records long")


def catalogue_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed scan of authors and texts, each written as JSON records with nulls kept."""
    counts = {}
    for name in ("authors", "texts"):
        df = load_table(spark, data_dir, name, typed=True)
        path = f"{folder}/{name}" if folder else new_snapshot_path(spark, f"export_{name}")
        counts[name] = export_records(df, path, "null")
    return export_counts(spark, counts)


def run_catalogue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_export(spark, data_dir)


def run_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the text-list items of every list as JSON records."""
    from lectern.operators.engagement import list_texts
    c = Catalog(spark, data_dir)
    items = list_texts(c.lists, c.list_elements, c.texts, c.interactions, 0)
    n = export_records(items, new_snapshot_path(spark, "export_list_texts"), "null")
    return spark.createDataFrame([(n,)], "records long")


def run_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports one nested profile record per user as JSON."""
    from lectern.operators.engagement import user_profiles
    c = Catalog(spark, data_dir)
    prof = user_profiles(c.users, c.interactions, c.authors, c.texts, c.lists, c.comments)
    n = export_records(prof, new_snapshot_path(spark, "export_profiles"), "null")
    return spark.createDataFrame([(n,)], "records long")


# Records written by the exports: one per row of what they export.
CATALOGUE_EXPORT_SQL = ("SELECT 'authors' AS table_name, count(*) AS records FROM authors "
                        "UNION ALL SELECT 'texts', count(*) FROM texts")
PROFILE_EXPORT_SQL = "SELECT count(*) AS records FROM users"


def export_records_sql() -> str:
    from lectern.operators.engagement import LIST_TEXTS_SQL
    return f"SELECT count(*) AS records FROM ({LIST_TEXTS_SQL})"
