"""Structured Streaming over the audit log.

The source is a folder (or glob) of event-log parquet files read with the declared schema. Every job
runs ``foreachBatch`` with a checkpoint, so a restart resumes after the last completed batch. Rows are
written under their batch id (see ``sources.store.BatchTable``): a repeated batch replaces what it wrote
before, which makes every sink exactly-once.

Duplicate deliveries (same log_id, identical rows) are removed against the job's own append-only
event table, partitioned by event_day (the ingest) or event_month (jobs that keep only aggregates,
where day folders would mean thousands of tiny files per batch). Copies share their event time, so
the anti-join is on (partition, log_id) and reads only the folders of the batch's own days; no
streaming state grows with the number of events, and late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import jsonlax
from stratum.sources.store import BatchTable, TableStore, param_key, store_for
from stratum.sources.tables import SCHEMAS

EVENT_SCHEMA = SCHEMAS["event_log"]
INGESTED_SCHEMA = (
    "log_id BIGINT, event_time TIMESTAMP_NTZ, event_type STRING, table_name STRING, record_id STRING, "
    "old_values STRING, new_values STRING, changed_by STRING, session_context STRING, severity INT, event_day DATE, "
    "event_month DATE")
PARSED_SCHEMA = (
    "log_id BIGINT, event_time TIMESTAMP_NTZ, event_day DATE, event_type STRING, table_name STRING, record_id STRING, "
    "old_amount DECIMAL(18,2), new_amount DECIMAL(18,2), changed_by STRING, severity INT")
CHANGE_TYPES = ["INSERT", "UPDATE", "DELETE"]


def event_log_files(source_dir: str) -> str:
    """Glob of the event-log files in a source folder."""
    return f"{source_dir.rstrip('/')}/event_log.parq*"


def read_file_stream(spark: SparkSession, schema: str, files: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of parquet files; a batch takes all that wait unless ``files_per_batch`` sets a limit."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files)


class DedupedEventStream:
    """Runs a stream over event-log files and hands each batch's new, de-duplicated events to a callback."""

    def __init__(self, spark: SparkSession, store: TableStore, job: str, files: str, partition: str = "event_day",
                 schema: str = INGESTED_SCHEMA, columns: dict[str, Column] | None = None):
        self.spark = spark
        self.partition = partition  # event_day or event_month: the folder level of the event table
        self.store = store
        self.files = files
        self.key = param_key(job, files)
        self.columns = columns or {}  # what the event table holds instead of columns of the events
        self.names = [c.split(" ")[0] for c in schema.split(", ")]
        self.events = BatchTable(spark, store.location(f"{job}_events", self.key), schema, (partition,))

    def batch_key(self, batch_id: int) -> str:
        return f"{self.key}-{batch_id:010d}"

    def new_events(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's events that no earlier batch brought, and return them."""
        rows = batch.dropDuplicates(["log_id"]).withColumn("event_day", F.to_date("event_time")) \
            .withColumn("event_month", F.trunc(F.to_date("event_time"), "month")).withColumns(self.columns)
        # Earlier copies can only sit in the folders of this batch's own days (months): read just
        # those, so a batch costs its own size, not the size of everything ingested so far. The
        # list has one value per calendar day (month) the batch touches, so it stays small.
        touched = [r[0] for r in rows.select(self.partition).distinct().collect()]
        in_folders = F.col(self.partition).isin([v for v in touched if v is not None])
        if None in touched:
            in_folders = in_folders | F.col(self.partition).isNull()
        prior = self.events.read(before=batch_id).filter(in_folders).select(
            F.col(self.partition).alias("_p_part"), F.col("log_id").alias("_p_log_id"))
        same = F.col(self.partition).eqNullSafe(F.col("_p_part")) & (F.col("log_id") == F.col("_p_log_id"))
        fresh = rows.join(prior, same, "left_anti").select(*self.names).persist()
        # Rebalance on the folder column: AQE splits a hot day over several writers and packs small
        # days together, so no task writes a third of a batch and tiny days do not each get a task.
        self.events.append(fresh.hint("rebalance", self.partition), batch_id)
        return fresh

    def run(self, on_batch: Callable[[DataFrame, int], None] | None = None, files_per_batch: int | None = None) -> None:
        def each(batch: DataFrame, batch_id: int) -> None:
            fresh = self.new_events(batch, batch_id)
            try:
                if on_batch is not None:
                    on_batch(fresh, batch_id)
            finally:
                fresh.unpersist()

        checkpoint = self.store.location("_stream_checkpoints", self.key)
        query = (read_file_stream(self.spark, EVENT_SCHEMA, self.files, files_per_batch).writeStream
                 .foreachBatch(each).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def _amount(doc_col: str) -> F.Column:
    doc = jsonlax.parse(doc_col)
    kind = jsonlax.kind(doc, "$.amount")
    numeric = kind.startswith("DECIMAL") | kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(doc, "$.amount", "decimal(18,2)"))


def audit_log_ingest(spark: SparkSession, source_dir: str, files: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Stream the audit log into a table partitioned by event_day, one row per log_id, with the
    before/after amounts parsed; return the table after the available input is processed."""
    parsed = {"record_id": F.trim("record_id"), "old_amount": _amount("old_values"), "new_amount": _amount("new_values")}
    job = DedupedEventStream(spark, store_for(spark, source_dir), "audit_log_ingest", files or event_log_files(source_dir),
                             schema=PARSED_SCHEMA, columns=parsed)
    job.run(files_per_batch=files_per_batch)
    return job.events.read().select(*job.names)


AUDIT_LOG_INGEST_SQL = """
WITH e AS (SELECT DISTINCT * FROM event_log),
v AS (SELECT *, CASE WHEN json_valid(old_values) THEN old_values END AS o, CASE WHEN json_valid(new_values) THEN new_values END AS n FROM e)
SELECT log_id, event_time, CAST(event_time AS DATE) AS event_day, event_type, table_name, trim(record_id) AS record_id,
  CASE WHEN json_type(o, '$.amount') IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(json_extract(o, '$.amount') AS DECIMAL(18,2)) END AS old_amount,
  CASE WHEN json_type(n, '$.amount') IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(json_extract(n, '$.amount') AS DECIMAL(18,2)) END AS new_amount,
  changed_by, severity
FROM v
"""


# ---------------------------------------------------------------- stream_event_counts

COUNTS_SCHEMA = "event_day DATE, event_type STRING, event_count BIGINT, max_severity INT"
# The running count table also keeps each group's latest event time (their maximum is the stream's
# progress) and the batch in which the group became final (NULL while open).
_RUNNING_SCHEMA = COUNTS_SCHEMA + ", last_time TIMESTAMP_NTZ, final_batch BIGINT"
_COUNT_COLUMNS = [c.split(" ")[0] for c in COUNTS_SCHEMA.split(", ")]


def stream_event_counts(spark: SparkSession, source_dir: str, files: str | None = None, lateness_days: int = 10,
                        files_per_batch: int | None = None) -> DataFrame:
    """Streaming count of distinct events per (event_day, event_type).

    Each batch folds its new events into the count table (a new snapshot per batch). A day is final
    once its end lies ``lateness_days`` behind the largest event time seen; the count table stamps
    the batch in which each group became final, and that batch appends exactly those groups to a
    table of final days, so each day is emitted there once. Progress and emitted state live in the
    count table itself, so no batch rereads the events or the earlier output."""
    store = store_for(spark, source_dir)
    job = DedupedEventStream(spark, store, "stream_event_counts", files or event_log_files(source_dir), "event_month")
    counts_table, final_table = "event_counts", "event_counts_final"

    def fold(fresh: DataFrame, batch_id: int) -> None:
        bkey = job.batch_key(batch_id)
        path = store.committed(counts_table, bkey) or store.commit(counted(fresh, batch_id), counts_table, bkey)
        newly_final = spark.read.schema(_RUNNING_SCHEMA).parquet(path).filter(F.col("final_batch") == batch_id)
        store.commit(newly_final.select(*_COUNT_COLUMNS), final_table, bkey)

    def counted(fresh: DataFrame, batch_id: int) -> DataFrame:
        prev_path = store.latest(counts_table, job.key)
        prev = spark.read.schema(_RUNNING_SCHEMA).parquet(prev_path) if prev_path else spark.createDataFrame([], _RUNNING_SCHEMA)
        delta = fresh.groupBy("event_day", "event_type").agg(
            F.count(F.lit(1)).alias("event_count"), F.max("severity").alias("max_severity"),
            F.max("event_time").alias("last_time"), F.lit(None).cast("bigint").alias("final_batch"))
        merged = prev.unionByName(delta).groupBy("event_day", "event_type").agg(
            F.sum("event_count").cast("bigint").alias("event_count"), F.max("max_severity").cast("int").alias("max_severity"),
            F.max("last_time").alias("last_time"), F.min("final_batch").alias("final_batch"))
        horizon = merged.agg(F.max("last_time")).first()[0]
        if horizon is not None:
            now_final = F.date_add(F.col("event_day"), 1 + lateness_days) <= F.to_date(F.lit(horizon))
            merged = merged.withColumn("final_batch", F.coalesce(
                F.col("final_batch"), F.when(now_final, F.lit(batch_id).cast("bigint"))))
        return merged

    job.run(fold, files_per_batch)
    latest = store.latest(counts_table, job.key)
    if not latest:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(_RUNNING_SCHEMA).parquet(latest).select(*_COUNT_COLUMNS)


STREAM_EVENT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM event_log)
SELECT CAST(event_time AS DATE) AS event_day, event_type, count(*) AS event_count, max(severity) AS max_severity
FROM e GROUP BY 1, 2
"""


# ---------------------------------------------------------------- stream_event_counts_final

def stream_event_counts_final(spark: SparkSession, source_dir: str, files: str | None = None,
                              lateness_days: int = 10, files_per_batch: int | None = None) -> DataFrame:
    """Counts per (event_day, event_type), each emitted once, when the day is final.

    Spark's own event-time machinery: a watermark ``lateness_days`` behind the largest event time
    seen, de-duplication of log_id within the watermark, and one-day windows in append mode, so a
    day's row is written once the watermark has passed the day's end and its state is dropped. The
    state holds only the days still open, whatever the length of the stream. Rows later than the
    watermark are dropped by design; the input promises none arrive that late. Output goes to the
    parquet file sink, whose commit log makes the written rows exactly-once across restarts."""
    files = files or event_log_files(source_dir)
    store = store_for(spark, source_dir)
    key = param_key("stream_event_counts_final", files, lateness_days)
    events = read_file_stream(spark, EVENT_SCHEMA, files, files_per_batch).withColumn("event_ts", F.col("event_time").cast("timestamp"))
    counts = (events.withWatermark("event_ts", f"{lateness_days} days")
              .dropDuplicatesWithinWatermark(["log_id"])
              .groupBy(F.window("event_ts", "1 day").alias("day"), "event_type")
              .agg(F.count(F.lit(1)).alias("event_count"), F.max("severity").alias("max_severity")))
    rows = counts.select(F.to_date(F.col("day.start")).alias("event_day"), "event_type",
                         F.col("event_count").cast("bigint"), F.col("max_severity").cast("int"))
    path = store.location("event_counts_final_days", key)
    query = (rows.writeStream.format("parquet").outputMode("append").option("path", path)
             .option("checkpointLocation", store.location("_stream_checkpoints", key))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(COUNTS_SCHEMA).parquet(path)


STREAM_EVENT_COUNTS_FINAL_SQL = """
WITH e AS (SELECT DISTINCT * FROM event_log WHERE event_time IS NOT NULL),
h AS (SELECT max(event_time) - INTERVAL 10 DAY AS horizon FROM e)
SELECT CAST(event_time AS DATE) AS event_day, event_type, count(*) AS event_count, max(severity) AS max_severity
FROM e, h GROUP BY 1, 2, h.horizon HAVING CAST(event_time AS DATE) + INTERVAL 1 DAY <= h.horizon
"""


# ---------------------------------------------------------------- stream_change_feed

CHANGES_SCHEMA = ("table_name STRING, record_id STRING, changes BIGINT, "
                  "latest STRUCT<event_time: TIMESTAMP_NTZ, log_id: BIGINT, event_type: STRING, new_values: STRING>")


def _fold_changes(deltas: DataFrame) -> DataFrame:
    """Combine partial per-record aggregates: changes add up, the latest change wins."""
    return deltas.groupBy("table_name", "record_id").agg(
        F.sum("changes").cast("bigint").alias("changes"), F.max("latest").alias("latest"))


def stream_change_feed(spark: SparkSession, source_dir: str, files: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Net latest change per audited record from the stream of INSERT / UPDATE / DELETE events.

    Merge-on-read: each batch appends only its own per-record partial aggregate (change count and
    latest change), so a batch costs its own size; reading folds the partials."""
    store = store_for(spark, source_dir)
    job = DedupedEventStream(spark, store, "stream_change_feed", files or event_log_files(source_dir), "event_month")
    deltas = BatchTable(spark, store.location("record_change_deltas", job.key), CHANGES_SCHEMA)

    def append_delta(fresh: DataFrame, batch_id: int) -> None:
        ev = fresh.withColumn("record_id", F.trim("record_id")).filter(
            F.col("event_type").isin(*CHANGE_TYPES) & F.col("record_id").isNotNull())
        delta = ev.groupBy("table_name", "record_id").agg(
            F.count(F.lit(1)).alias("changes"),
            F.max(F.struct("event_time", "log_id", "event_type", "new_values")).alias("latest"))
        deltas.append(delta, batch_id)

    job.run(append_delta, files_per_batch)
    rows = _fold_changes(deltas.read())
    return rows.select("table_name", "record_id", F.col("latest.event_type").alias("last_op"), "changes",
                       F.col("latest.event_time").alias("last_time"),
                       F.when(F.col("latest.event_type") != "DELETE", F.col("latest.new_values")).alias("new_values"))


STREAM_CHANGE_FEED_SQL = """
WITH e AS (SELECT DISTINCT * FROM event_log),
c AS (SELECT table_name, trim(record_id) AS record_id, event_type, event_time, log_id, new_values FROM e
      WHERE event_type IN ('INSERT', 'UPDATE', 'DELETE') AND trim(record_id) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, record_id ORDER BY event_time DESC, log_id DESC) AS rn,
             count(*) OVER (PARTITION BY table_name, record_id) AS changes FROM c)
SELECT table_name, record_id, event_type AS last_op, changes, event_time AS last_time,
       CASE WHEN event_type <> 'DELETE' THEN new_values END AS new_values
FROM r WHERE rn = 1
"""
