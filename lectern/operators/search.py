"""Global, per-field and ranked search over authors and texts.

Every word of a query becomes one predicate per table, so a multi-word
search is a single scan of each table rather than one query per word.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.labels import author_label, author_label_sql, text_label, text_label_sql
from lectern.functions.text import contains_ci, first_id, query_words
from lectern.sources.tables import Catalog

AUTHOR_SEARCH_FIELDS = ["author_name", "author_nationality", "author_positions", "author_birth_city",
                        "author_birth_country", "author_name_language"]
TEXT_SEARCH_FIELDS = ["text_title", "text_author"]


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _search(texts: DataFrame, authors: DataFrame, wikilabels: DataFrame, words: list[str]) -> DataFrame:
    """Hits (value, type, author_id, label) matching every word in some searched field."""
    t_match = _all([F.coalesce(_any([contains_ci(f, w) for f in TEXT_SEARCH_FIELDS]), F.lit(False))
                    for w in words])
    t = texts.filter(t_match).select("text_id", "text_author_q", text_label("full").alias("label"))
    owners = authors.select(F.col("author_q").alias("text_author_q"),
                            F.col("author_id").cast("string").alias("author_id")) \
        .filter(F.col("text_author_q").isNotNull())
    text_hits = t.join(owners, "text_author_q", "left").select(
        F.col("text_id").alias("value"), F.lit("text").alias("type"), "author_id", "label")

    flags = [f"__w{i}" for i in range(len(words))]
    label_cols = [F.coalesce(contains_ci("elementLabel", w), F.lit(False)).alias(f)
                  for w, f in zip(words, flags)]
    labels = wikilabels.select(F.col("element").alias("author_q"), *label_cols)
    if flags:
        labels = labels.filter(_any([F.col(f) for f in flags])) \
            .groupBy("author_q").agg(*[F.max(f).alias(f) for f in flags])
    a = authors.join(labels, "author_q", "left") if flags else authors
    a_match = _all([F.coalesce(_any([contains_ci(f, w) for f in AUTHOR_SEARCH_FIELDS]), F.lit(False))
                    | F.coalesce(F.col(flag), F.lit(False)) for w, flag in zip(words, flags)])
    author_hits = a.filter(a_match).select(
        F.col("author_id").alias("value"), F.lit("author").alias("type"),
        F.lit(None).cast("string").alias("author_id"), author_label().alias("label"))
    return text_hits.unionByName(author_hits).filter(F.col("label").isNotNull()).distinct()


def search_all(texts: DataFrame, authors: DataFrame, wikilabels: DataFrame, token: str) -> DataFrame:
    """Global search for one token (trimmed), typed and labelled."""
    return _search(texts, authors, wikilabels, [token.strip()])


def search_terms(texts: DataFrame, authors: DataFrame, wikilabels: DataFrame, query: str) -> DataFrame:
    """Hits that match every space-separated word of ``query``, each in any field."""
    return _search(texts, authors, wikilabels, query_words(query))


def _like_sql(col: str, token: str) -> str:
    esc = token.replace("'", "''").replace("\\", "\\\\")
    return f"lower({col}) LIKE lower('%{esc}%') ESCAPE '\\'"


def search_terms_sql(query: str) -> str:
    """Reference SQL for a multi-word search: an intersection of one-word searches."""
    words = query_words(query)
    parts = []
    for w in words:
        t = " OR ".join(_like_sql(f"t.{f}", w) for f in TEXT_SEARCH_FIELDS)
        a = " OR ".join(_like_sql(f"a.{f}", w) for f in AUTHOR_SEARCH_FIELDS)
        lab = _like_sql("l.elementLabel", w)
        parts.append(text_label_sql("full", "t.", author_label_sql("a.", f"""
SELECT t.text_id AS value, 'text' AS type, CAST(o.author_id AS VARCHAR) AS author_id, {{full_label}} AS label
FROM texts t LEFT JOIN authors o ON o.author_q = t.text_author_q WHERE ({t}) AND t.text_title IS NOT NULL
UNION
SELECT a.author_id, 'author', CAST(NULL AS VARCHAR), {{label}} FROM authors a
WHERE ({a}) OR a.author_q IN (SELECT l.element FROM wikilabels l WHERE {lab})""")))
    return "\nINTERSECT\n".join(f"({p})" for p in parts)


def search_fields(df: DataFrame, kind: str, query: str, fields: list[str] | None = None) -> DataFrame:
    """Search one kind over chosen fields, each cast to text and cut to 255 characters."""
    if kind == "authors":
        fields = fields or ["author_name"]
        id_col, label, first = "author_id", author_label(), F.lit(None).cast("long")
    else:
        fields = fields or ["text_title", "text_author"]
        id_col, label, first = "text_id", text_label("full"), first_id("author_id")
    cut = [F.substring(F.col(f).cast("string"), 1, 255) for f in fields]
    match = _all([F.coalesce(_any([contains_ci(c, w) for c in cut]), F.lit(False))
                  for w in query_words(query)])
    return df.filter(match).select(
        F.col(id_col).alias("id"), F.col(id_col).alias("value"), label.alias("label"),
        first.alias("first_author_id"), *fields).distinct()


def search_fields_sql(kind: str, query: str) -> str:
    words = query_words(query)
    if kind == "authors":
        conds = " AND ".join(f"({_like_sql('left(author_name, 255)', w)})" for w in words)
        return author_label_sql("", f"""SELECT DISTINCT author_id AS id, author_id AS value, {{label}} AS label,
            CAST(NULL AS BIGINT) AS first_author_id, author_name FROM authors WHERE {conds or 'true'}""")
    conds = " AND ".join(f"({_like_sql('left(text_title, 255)', w)} OR {_like_sql('left(text_author, 255)', w)})"
                         for w in words)
    return text_label_sql("full", "", f"""SELECT DISTINCT text_id AS id, text_id AS value, {{full_label}} AS label,
        CASE WHEN regexp_matches(split_part(author_id, ', ', 1), '^-?[0-9]{{1,18}}$')
             THEN CAST(split_part(author_id, ', ', 1) AS BIGINT) END AS first_author_id,
        text_title, text_author FROM texts WHERE {conds or 'true'}""")


# --- ranking -----------------------------------------------------------------

AUTHOR_RANK_FIELDS = ["author_name", "author_positions", "author_nationality", "author_birth_city",
                      "author_birth_country", "author_name_language", "author_q"]
TEXT_RANK_FIELDS = ["text_title", "text_author", "text_language", "text_q"]
# A token is a maximal run of letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def query_terms(query: str) -> list[str]:
    """Distinct lower-case tokens of a query, in first-seen order."""
    seen: list[str] = []
    for tok in re.findall(r"[^\W_]+", query.lower()):
        if tok not in seen:
            seen.append(tok)
    return seen


def cover_density(docs: DataFrame, id_col: str, text_col: str, terms: list[str]) -> DataFrame:
    """(id, score): sum over covers of 0.1 / (1 + non-query tokens in the cover).

    A cover is a minimal token span holding every term. Tokens are exploded
    with their positions and only query-term tokens are kept; for each such
    token q a running window per document gives the latest position of every
    term, whose least value p starts the shortest span ending at q. The span
    is a cover when q's term does not occur again inside it.
    """
    if not terms:
        return docs.select(F.col(id_col).alias("id"), F.lit(0.0).alias("score")).limit(0)
    toks = docs.select(F.col(id_col).alias("id"),
                       F.posexplode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0))
                       .alias("pos", "tok")).filter(F.col("tok").isin(terms))
    by_pos = Window.partitionBy("id").orderBy("pos")
    running = by_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toks = toks.withColumn("idx", F.row_number().over(by_pos))
    last, last_idx = [f"__l{i}" for i in range(len(terms))], [f"__k{i}" for i in range(len(terms))]
    for t, lc, kc in zip(terms, last, last_idx):
        toks = toks.withColumn(lc, F.max(F.when(F.col("tok") == t, F.col("pos"))).over(running)) \
            .withColumn(kc, F.max(F.when(F.col("tok") == t, F.col("idx"))).over(running))

    def least(cols):
        return F.least(*[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])
    toks = toks.withColumn("p", least(last)).withColumn("p_idx", least(last_idx)) \
        .withColumn("prev_same", F.lag("pos").over(Window.partitionBy("id", "tok").orderBy("pos")))
    covers = toks.filter(_all([F.col(c).isNotNull() for c in last])
                         & (F.col("prev_same").isNull() | (F.col("prev_same") < F.col("p"))))
    other = (F.col("pos") - F.col("p") + 1) - (F.col("idx") - F.col("p_idx") + 1)
    return covers.groupBy("id").agg(F.sum(F.lit(0.1) / (other + 1)).alias("score"))


def search_ranked(df: DataFrame, kind: str, query: str) -> DataFrame:
    """Matching rows with their cover-density score (0 when no cover)."""
    if kind == "authors":
        fields, id_col, label = AUTHOR_RANK_FIELDS, "author_id", author_label()
    else:
        fields, id_col, label = TEXT_RANK_FIELDS, "text_id", text_label("full")
    match = _all([F.coalesce(_any([contains_ci(f, w) for f in fields]), F.lit(False))
                  for w in query_words(query)])
    hits = df.filter(match).select(F.col(id_col).alias("id"), label.alias("label"),
                                   F.concat_ws(" ", *[F.col(f) for f in fields]).alias("__doc"))
    scores = cover_density(hits, "id", "__doc", query_terms(query))
    return hits.join(scores, "id", "left").select(
        "id", "label", F.coalesce("score", F.lit(0.0)).alias("score"))


def search_ranked_sql(kind: str, query: str) -> str:
    """Reference SQL for ranked search: covers found as spans whose two end terms occur once in them."""
    if kind == "authors":
        fields, id_col = AUTHOR_RANK_FIELDS, "author_id"
        label = author_label_sql("d.")
    else:
        fields, id_col = TEXT_RANK_FIELDS, "text_id"
        label = text_label_sql("full", "d.")
    words = query_words(query)
    match = " AND ".join("(" + " OR ".join(_like_sql(f"d.{f}", w) for f in fields) + ")" for w in words) or "true"
    terms = query_terms(query)
    tlist = ", ".join("'" + t.replace("'", "''") + "'" for t in terms)
    table = "authors" if kind == "authors" else "texts"
    return f"""
WITH d AS (SELECT d.{id_col} AS id, {label} AS label, concat_ws(' ', {', '.join('d.' + f for f in fields)}) AS doc
           FROM {table} d WHERE {match}),
a AS (SELECT id, regexp_extract_all(lower(doc), '[\\p{{L}}\\p{{N}}]+') AS toks FROM d),
tk AS (SELECT id, unnest(toks) AS t, unnest(range(len(toks))) AS pos FROM a),
q AS (SELECT * FROM tk WHERE t IN ({tlist or "NULL"})),
spans AS (SELECT x.id, x.pos AS p, y.pos AS qp, x.t AS tp, y.t AS tq FROM q x JOIN q y ON x.id = y.id AND x.pos <= y.pos),
covers AS (SELECT s.id, s.p, s.qp, count(*) AS inside FROM spans s JOIN q z ON z.id = s.id AND z.pos BETWEEN s.p AND s.qp
           GROUP BY s.id, s.p, s.qp, s.tp, s.tq
           HAVING count(DISTINCT z.t) = {len(terms)} AND sum(CASE WHEN z.t = s.tp THEN 1 ELSE 0 END) = 1
              AND sum(CASE WHEN z.t = s.tq THEN 1 ELSE 0 END) = 1),
sc AS (SELECT id, sum(0.1 / (1 + (qp - p + 1) - inside)) AS score FROM covers GROUP BY id)
SELECT d.id, d.label, coalesce(sc.score, 0.0) AS score FROM d LEFT JOIN sc USING (id)
"""


# --- jobs --------------------------------------------------------------------
# Default searches of the query entry points.

DEFAULT_TOKEN = "ar"
DEFAULT_QUERY = "ar an"
DEFAULT_RANKED = ("texts", "songs")


def run_search_all(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return search_all(c.texts, c.authors, c.wikilabels, DEFAULT_TOKEN)


def run_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return search_terms(c.texts, c.authors, c.wikilabels, DEFAULT_QUERY)


def run_search_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_fields(Catalog(spark, data_dir).texts, "texts", DEFAULT_QUERY)


def run_search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    kind, query = DEFAULT_RANKED
    c = Catalog(spark, data_dir)
    return search_ranked(c.texts if kind == "texts" else c.authors, kind, query)
