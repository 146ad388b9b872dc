"""Declared schemas of the catalogue, extract and community tables, and typed scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, TS, D, BIN = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                          T.TimestampType(), T.DateType(), T.BinaryType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _place(prefix: str):
    return [(f"{prefix}date", S), (f"{prefix}city", S), (f"{prefix}country", S),
            (f"{prefix}coordinates", S), (f"{prefix}year", I), (f"{prefix}month", I),
            (f"{prefix}day", I)]


SCHEMAS: dict[str, T.StructType] = {
    "authors": _schema(
        ("author_id", L), ("author_name", S), ("author_positions", S), ("author_name_language", S),
        *_place("author_birth_"), *_place("author_death_"),
        ("author_nationality", S), ("author_gender", S), ("author_floruit", S), ("author_q", S),
        ("author_wikipedia", S), ("author_added_date", TS), ("author_duplicate", I),
        ("author_deleted", B)),
    "texts": _schema(
        ("text_id", L), ("text_title", S), ("text_author", S), ("author_id", S), ("text_type", S),
        ("text_genre", S), ("text_language", S), ("text_original_publication_date", S),
        ("text_original_publication_year", I), ("text_original_publication_month", I),
        ("text_original_publication_day", I), ("text_original_publication_publisher", S),
        ("text_original_publication_publisher_loc", S), ("text_original_publication_type", S),
        ("text_original_publication_length", I), ("text_original_publication_length_type", S),
        ("text_writing_start", I), ("text_writing_end", I), ("text_q", S), ("text_author_q", S),
        ("text_wikipedia", S), ("text_description", S), ("text_image", S),
        ("text_added_date", TS), ("text_deleted", B)),
    "wikiauthors": _schema(
        ("author", S), ("authorLabel", S), ("birthdate", S), ("deathdate", S), ("floruit", S),
        ("birthplace", S), ("birthplaceLabel", S), ("birthplacecountry", S), ("deathplace", S),
        ("deathplaceLabel", S), ("deathplacecountry", S), ("occupations", S), ("languages", S),
        ("country", S), ("countryQ", S), ("dateuploaded", TS)),
    "wikitexts": _schema(
        ("book", S), ("bookLabel", S), ("author", S), ("title", S), ("language", S),
        ("origincountry", S), ("country", S), ("date", S), ("type", S), ("typeLabel", S),
        ("dateuploaded", TS)),
    "wikilabels": _schema(("element", S), ("elementLabel", S), ("lang", S)),
    "users": _schema(("user_id", L), ("user_name", S), ("user_email", S), ("user_role", S),
                     ("user_created", D), ("hashed_password", BIN)),
    "user_sessions": _schema(("user_session_id", L), ("hash", S), ("user_id", L)),
    "interactions": _schema(("interaction_id", L), ("interaction_kind", S), ("target_id", L),
                            ("user_id", L), ("interaction_date", TS)),
    "lists": _schema(("list_id", L), ("list_name", S), ("list_description", S), ("list_type", S),
                     ("list_created", D), ("list_modified", D), ("user_id", L),
                     ("list_deleted", B), ("list_private", B), ("list_url", S)),
    "list_elements": _schema(("element_id", L), ("list_id", L), ("value", L),
                             ("element_added", D), ("order_rank", I)),
    "comments": _schema(("comment_id", L), ("user_id", L), ("parent_comment_id", L),
                        ("comment_type", S), ("comment_type_id", L), ("comment_content", S),
                        ("comment_created_at", TS), ("comment_edited_at", TS),
                        ("comment_likes", I), ("comment_dislikes", I), ("comment_deleted", B)),
    "api_requests": _schema(("request_seq", L), ("request_ts", TS), ("route", S), ("user_id", L),
                            ("hash", S), ("body", S)),
}

# Interaction kinds, grouped by what their target_id points at.
TEXT_KINDS = ["checks", "watch", "favorites", "dislikes"]
AUTHOR_KINDS = ["author_watch"]
LIST_KINDS = ["list_watchlist", "list_like", "list_dislike"]
COMMENT_KINDS = ["comment_like", "comment_dislike"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str, typed: bool = True) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``.

    With ``typed`` the declared schema is imposed, so a column stored with a
    different type fails the scan instead of flowing on silently.
    """
    reader = spark.read
    if typed and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def load_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Typed scan of a table in a live database.

    With a numeric ``partition_column`` and its bounds the read is split into
    ``partitions`` range queries that run in parallel, instead of one query
    through a single connection. Columns are then cast to the declared schema.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower) \
            .option("upperBound", upper).option("numPartitions", partitions or 8)
    df = reader.load()
    name = table.split(".")[-1].lower()
    if name in SCHEMAS:
        from pyspark.sql import functions as F
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
    return df


class Catalog:
    """Lazy access to the tables of one data folder: ``Catalog(spark, d).authors``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.data_dir, name)
        return self._cache[name]
