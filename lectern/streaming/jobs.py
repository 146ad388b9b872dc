"""Structured Streaming jobs that keep engagement results current.

Each job reads a table as an unbounded file stream, removes repeated
arrivals with state-store deduplication on the row's id, keeps its running
result in streaming state and hands each micro-batch's updated keys to
``foreachBatch``. The sink is a changelog: every batch appends its updated
rows under ``batch_id=<n>/attempt=<id>``; a replayed batch writes the same
rows again under a new attempt, readers collapse identical rows, and the
current table is the latest row per key. Nothing is overwritten or deleted.
The query checkpoint records source offsets and state, so a restarted job
neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import heapq
import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from lectern.operators.changes import MARK_KEY, interaction_changes
from lectern.operators.engagement import DEFAULT_NOW, feed_events, feed_rows
from lectern.session import checkpoint_dir, output_root
from lectern.sources.requests import FIELDS
from lectern.sources.tables import SCHEMAS, TEXT_KINDS, Catalog, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir`` with its declared schema.

    The table may be one file or a folder of files that keep arriving.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", data_dir.rstrip("/"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(data_dir, name) + "*")


class Changelog:
    """Append-only keyed table: each micro-batch adds its updated rows under its batch id."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        # Written at once: looking for a first row would run the batch, with its state, twice.
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(
            f"{self.path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    def history(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType()),
                               T.StructField("attempt", T.StringType())])
        try:
            return spark.read.schema(schema).parquet(self.path).drop("attempt").distinct()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return spark.createDataFrame([], schema).drop("attempt")
            raise

    def latest_rows(self, spark: SparkSession, key: list[str]) -> DataFrame:
        """The latest version of every key."""
        hist = self.history(spark)
        cols = [c for c in self.schema.fieldNames() if c not in key]
        latest = hist.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch_id").alias("__r"))
        return latest.select(*key, *[F.col("__r").getField(c).alias(c) for c in cols])

    def latest_groups(self, spark: SparkSession, group: list[str]) -> DataFrame:
        """All rows of every group's latest batch (for groups written as a whole)."""
        hist = self.history(spark)
        last = hist.groupBy(*group).agg(F.max("batch_id").alias("__last"))
        last = last.select(*[F.col(g).alias(f"__g_{g}") for g in group], "__last")
        cond = F.col("batch_id") == F.col("__last")
        for g in group:
            cond = cond & F.col(g).eqNullSafe(F.col(f"__g_{g}"))
        return hist.join(last, cond).drop("batch_id", "__last", *[f"__g_{g}" for g in group])


def _job_paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return (f"{checkpoint_dir(spark)}/streams/{job}-{tag}", f"{output_root(spark)}/streams/{job}-{tag}")


def run_stream(df: DataFrame, log: Changelog, checkpoint: str, output_mode: str = "update",
               available_now: bool = True) -> None:
    """Run ``df`` into ``log`` until the available input is consumed."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(log.write_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    writer.start().awaitTermination()


# --- mark counts per text ----------------------------------------------------

COUNT_SCHEMA = T.StructType([T.StructField("text_id", T.LongType()),
                             *[T.StructField(k, T.LongType()) for k in TEXT_KINDS]])


def interaction_counts_updates(marks: DataFrame) -> DataFrame:
    """Streaming running counts per text over deduplicated marks."""
    unique = marks.dropDuplicates(["interaction_id"])
    text_marks = unique.filter(F.col("interaction_kind").isin(TEXT_KINDS) & F.col("target_id").isNotNull())
    return text_marks.groupBy(F.col("target_id").alias("text_id")).agg(
        *[F.count_if(F.col("interaction_kind") == k).cast("long").alias(k) for k in TEXT_KINDS])


def interaction_counts_stream(spark: SparkSession, data_dir: str, texts: DataFrame,
                              checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Bring the per-text counts up to date with the stream, then return them for every text."""
    cp, out = _job_paths(spark, "interaction_counts", data_dir)
    log = Changelog(output or out, COUNT_SCHEMA)
    run_stream(interaction_counts_updates(table_stream(spark, data_dir, "interactions")), log, checkpoint or cp)
    current = log.latest_rows(spark, ["text_id"])
    return texts.select("text_id").join(current, "text_id", "left") \
        .select("text_id", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in TEXT_KINDS])


# --- current marks from the change-request stream ----------------------------

MARK_SCHEMA = T.StructType([T.StructField("interaction_kind", T.StringType()),
                            T.StructField("user_id", T.LongType()), T.StructField("target_id", T.LongType()),
                            T.StructField("condition", T.BooleanType()), T.StructField("ts", T.TimestampType()),
                            T.StructField("seq", T.LongType())])


def mark_change_updates(requests: DataFrame) -> DataFrame:
    """Streaming last change per mark, ordered by request_seq whatever the arrival order."""
    good = requests.dropDuplicates(["request_seq"])
    good = good.withColumn(FIELDS, F.when(F.col("body").rlike(r"(?s)^\s*\{.*\}\s*$"),
                                          F.from_json("body", T.MapType(T.StringType(), T.StringType())))) \
        .filter(F.col(FIELDS).isNotNull())
    ch = interaction_changes(good)
    last = ch.groupBy(*MARK_KEY).agg(F.max_by(F.struct("condition", "ts", "seq"), "seq").alias("__l"))
    return last.select(*MARK_KEY, F.col("__l.condition").alias("condition"), F.col("__l.ts").alias("ts"),
                       F.col("__l.seq").alias("seq"))


def interaction_state_stream(spark: SparkSession, data_dir: str, interactions: DataFrame,
                             checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Bring the text and author marks up to date with the request stream."""
    cp, out = _job_paths(spark, "interaction_state", data_dir)
    log = Changelog(output or out, MARK_SCHEMA)
    run_stream(mark_change_updates(table_stream(spark, data_dir, "api_requests")), log, checkpoint or cp)
    last = log.latest_rows(spark, MARK_KEY).withColumn("__changed", F.lit(True))
    kinds = TEXT_KINDS + ["author_watch"]
    stored = interactions.filter(F.col("interaction_kind").isin(kinds) & F.col("target_id").isNotNull()) \
        .groupBy(*MARK_KEY).agg(F.max("interaction_date").alias("__stored"))
    j = stored.join(last, MARK_KEY, "full_outer")
    changed = F.coalesce(F.col("__changed"), F.lit(False))
    present = F.when(changed, F.coalesce(F.col("condition"), F.lit(False))).otherwise(F.lit(True))
    return j.filter(present).select(*MARK_KEY, F.when(changed, F.col("ts")).otherwise(F.col("__stored"))
                                    .alias("interaction_date"))


# --- per-user activity feed --------------------------------------------------

FEED_EVENT_SCHEMA = T.StructType([
    T.StructField("interaction_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("interaction_kind", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("target_id", T.LongType()), T.StructField("interaction_date", T.TimestampType()),
    T.StructField("rank", T.IntegerType())])
_FEED_STATE = T.StructType([T.StructField("events", T.StringType())])
# Inside the grouped state, dates are microseconds since 1970, whatever the session's time zone.
_FEED_UPDATE_SCHEMA = T.StructType([T.StructField(f.name, T.LongType()) if f.name == "interaction_date" else f
                                    for f in FEED_EVENT_SCHEMA.fields])
_EVENT_COLS = ["interaction_id", "user_id", "interaction_kind", "type", "target_id", "interaction_date"]


def _newest_n(n: int):
    """Grouped-state function keeping each user's ``n`` newest events (ids counted once).

    Most users have few events in a batch, so plain lists are much cheaper here than data frames.
    """
    number, date = _EVENT_COLS.index("interaction_id"), _EVENT_COLS.index("interaction_date")

    def values(column):
        """None for nulls; pandas turns whole numbers beside nulls into floats."""
        return column.convert_dtypes().astype(object).where(column.notna(), None).tolist() if column.hasnans else column.tolist()

    def newest_first(event):
        return tuple((event[i] is not None, event[i] or 0) for i in (date, number))

    def update(key, batches, state):
        events = {event[number]: event for event in json.loads(state.get[0])} if state.exists else {}
        for batch in batches:
            for event in zip(*(values(batch[c]) for c in _EVENT_COLS)):
                events.setdefault(event[number], event)
            events = {event[number]: event for event in heapq.nlargest(n, events.values(), newest_first)}
        state.update((json.dumps(list(events.values())),))
        yield pd.DataFrame([(*event, rank) for rank, event in enumerate(events.values(), 1)],
                           columns=[*_EVENT_COLS, "rank"], dtype=object)
    return update


def feed_updates(marks: DataFrame, n: int) -> DataFrame:
    """Streaming per-user top-n events; each update emits the user's whole current feed."""
    events = feed_events(marks).withColumn("interaction_date", F.unix_micros("interaction_date"))
    newest = events.groupBy("user_id").applyInPandasWithState(
        _newest_n(n), _FEED_UPDATE_SCHEMA, _FEED_STATE, "update", GroupStateTimeout.NoTimeout)
    return newest.withColumn("interaction_date", F.timestamp_micros("interaction_date"))


def activity_feed_stream(spark: SparkSession, data_dir: str, texts: DataFrame, authors: DataFrame,
                         users: DataFrame, n: int = 10, now: dt.datetime = DEFAULT_NOW,
                         checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Bring every user's feed up to date with the mark stream and return it named and aged."""
    cp, out = _job_paths(spark, f"user_feed_{n}", data_dir)
    log = Changelog(output or out, FEED_EVENT_SCHEMA)
    run_stream(feed_updates(table_stream(spark, data_dir, "interactions"), n), log, checkpoint or cp)
    top = log.latest_groups(spark, ["user_id"])
    return feed_rows(top, texts, authors, users, now)


# --- jobs --------------------------------------------------------------------

def run_interaction_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return interaction_counts_stream(spark, data_dir, Catalog(spark, data_dir).texts)


def run_interaction_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return interaction_state_stream(spark, data_dir, Catalog(spark, data_dir).interactions)


def run_activity_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return activity_feed_stream(spark, data_dir, c.texts, c.authors, c.users, 10, DEFAULT_NOW)
