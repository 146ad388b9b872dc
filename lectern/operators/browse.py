"""Faceted browsing: filters, sorted pages, counts and facet values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.labels import author_label, author_label_sql, text_label
from lectern.functions.text import contains_ci, split_list
from lectern.operators.ordering import global_positions
from lectern.sources.tables import Catalog

KINDS = {"authors": ("author_id", author_label), "texts": ("text_id", lambda: text_label("full"))}


def _open(v) -> bool:
    return v is None or v == ""


def filter_condition(filters: dict | None) -> Column | None:
    """Compile a browse filter spec into one predicate (None when nothing filters).

    A list of strings matches a value containing any of them, ignoring case,
    with '%' and '_' as wildcards. A ``{"min": .., "max": ..}`` dict is an
    inclusive range in which '' or None leaves a side open and 0 is a real
    bound. Empty selections are skipped; columns are ANDed; nulls never match.
    """
    conds = []
    for column, spec in (filters or {}).items():
        if isinstance(spec, dict):
            lo, hi = spec.get("min"), spec.get("max")
            parts = []
            if not _open(lo):
                parts.append(F.col(column) >= F.lit(lo))
            if not _open(hi):
                parts.append(F.col(column) <= F.lit(hi))
            if parts:
                conds.append(reduce(lambda a, b: a & b, parts))
        else:
            tokens = [t for t in (spec or [])]
            if tokens:
                text = F.col(column).cast("string")
                conds.append(reduce(lambda a, b: a | b, [contains_ci(text, t) for t in tokens]))
    return reduce(lambda a, b: a & b, conds) if conds else None


def browse_filter(df: DataFrame, filters: dict | None) -> DataFrame:
    cond = filter_condition(filters)
    return df if cond is None else df.filter(F.coalesce(cond, F.lit(False)))


def browse_count(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """``result_length``: rows matching the filter, before paging."""
    return browse_filter(df, filters).agg(F.count(F.lit(1)).alias("result_length"))


def _book_counts_for(page: DataFrame, texts: DataFrame) -> DataFrame:
    """Book counts of the authors on one page.

    The page holds at most ``page_length`` rows, a bound fixed by the request,
    so it is broadcast and only the texts of those authors are counted.
    """
    keys = page.select(F.col("author_id").cast("string").alias("__key"), "author_id")
    hits = texts.select(F.col("author_id").alias("__key")).join(F.broadcast(keys), "__key")
    return hits.groupBy("author_id").agg(F.count(F.lit(1)).alias("book_cnt"))


# Rows up to which a page is found by sorting the rows before it in one task.
ROWS_IN_ONE_TASK = 10_000


def browse_page(df: DataFrame, kind: str, filters: dict | None = None, sort: str | None = None,
                order: str = "asc", page: int = 1, page_length: int = 20,
                texts: DataFrame | None = None, book_counts: DataFrame | None = None) -> DataFrame:
    """One page of filtered rows sorted on ``sort`` (nulls last ascending, first descending).

    Ties break on the id, so pages partition the result. Pages beyond the first
    ``ROWS_IN_ONE_TASK`` rows are found by numbering ids and sort keys in many
    tasks. Authors carry
    ``book_cnt`` (0 when none) from ``book_counts`` when given, else counted
    from ``texts`` for the page's authors only; texts carry a null ``book_cnt``.
    """
    id_col, label = KINDS[kind]
    sort = sort or id_col
    key = F.col(sort).desc_nulls_first() if order == "desc" else F.col(sort).asc_nulls_last()
    ordering = [key] if sort == id_col else [key, F.col(id_col).asc()]
    offset = (page - 1) * page_length
    labelled = browse_filter(df, filters).select(
        F.col(id_col).alias("id"), label().alias("label"), *df.columns)
    if offset + page_length <= ROWS_IN_ONE_TASK:
        top = labelled.orderBy(*ordering).limit(offset + page_length)
        w = Window.orderBy(*ordering)
        paged = top.withColumn("position", F.row_number().over(w).cast("long")) \
            .filter(F.col("position") > offset)
    else:
        numbered = global_positions(labelled.select(*{id_col, sort}), ordering, "position")
        on_page = numbered.filter(F.col("position").between(offset + 1, offset + page_length)).select(id_col, "position")
        paged = labelled.join(F.broadcast(on_page), id_col)  # at most a page of rows
    if kind == "authors":
        if book_counts is None:
            counts = _book_counts_for(paged, texts)
        else:
            counts = book_counts.select("author_id", "book_cnt") \
                .join(F.broadcast(paged.select("author_id")), "author_id")
        paged = paged.join(counts, "author_id", "left") \
            .withColumn("book_cnt", F.coalesce("book_cnt", F.lit(0)).cast("long"))
    else:
        paged = paged.withColumn("book_cnt", F.lit(None).cast("long"))
    return paged.select("id", "position", "label", "book_cnt", *df.columns)


AUTHOR_FACETS = ["author_positions", "author_name_language", "author_birth_country",
                 "author_death_country", "author_nationality", "author_birth_city", "author_death_city"]
TEXT_FACETS = ["text_type", "text_language"]


def _facet_pieces(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("v")) for c in columns])
    return (df.select(F.explode(pairs).alias("p"))
            .select(F.col("p.facet").alias("facet"), F.explode(split_list("p.v")).alias("value"))
            .filter(F.col("value") != ""))


def facet_values(authors: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct pieces of every facet column with their rank in binary order.

    One scan per table unpivots all facet columns; ranks are global positions
    minus the facet's first position, so no window gathers a facet in one task.
    """
    values = _facet_pieces(authors, AUTHOR_FACETS).unionByName(_facet_pieces(texts, TEXT_FACETS)).distinct()
    ranked = global_positions(values, [F.col("facet").asc(), F.col("value").asc()], "__pos")
    first = ranked.groupBy("facet").agg(F.min("__pos").alias("__first"))
    return ranked.join(F.broadcast(first), "facet") \
        .select("facet", "value", (F.col("__pos") - F.col("__first") + 1).alias("rank"))


def _facet_sql() -> str:
    parts = [f"SELECT '{c}' AS facet, unnest(string_split({c}, ', ')) AS value FROM authors WHERE {c} <> ''"
             for c in AUTHOR_FACETS]
    parts += [f"SELECT '{c}', unnest(string_split({c}, ', ')) FROM texts WHERE {c} <> ''" for c in TEXT_FACETS]
    return ("SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value) AS rank FROM ("
            "SELECT DISTINCT facet, value FROM (" + " UNION ALL ".join(parts) + ") WHERE value <> '')")


FACET_VALUES_SQL = _facet_sql()

BROWSE_COUNT_SQL = "SELECT count(*) AS result_length FROM authors"


# First page of twenty authors by name, with book counts.
BROWSE_PAGE_SQL = author_label_sql("a.", """
WITH p AS (SELECT a.author_id AS id, {label} AS label,
             row_number() OVER (ORDER BY a.author_name ASC NULLS LAST, a.author_id) AS position
           FROM authors a QUALIFY position <= 20),
b AS (SELECT a.author_id, count(*) AS book_cnt FROM authors a JOIN texts t ON t.author_id = CAST(a.author_id AS VARCHAR)
      GROUP BY a.author_id)
SELECT p.id, p.position, p.label, coalesce(b.book_cnt, 0) AS book_cnt FROM p LEFT JOIN b ON b.author_id = p.id
""")


# --- jobs --------------------------------------------------------------------
# The default request is the first page of twenty authors sorted by name.

DEFAULT_BROWSE = {"kind": "authors", "filters": {}, "sort": "author_name", "order": "asc",
                  "page": 1, "page_length": 20}


def run_browse_page(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    p = DEFAULT_BROWSE
    return browse_page(c.authors, p["kind"], p["filters"], p["sort"], p["order"], p["page"],
                       p["page_length"], texts=c.texts)


def run_browse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse_count(Catalog(spark, data_dir).authors, {})


def run_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return facet_values(c.authors, c.texts)
