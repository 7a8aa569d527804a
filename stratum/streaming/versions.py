"""Streaming maintenance of the transaction versions table.

History rows (closed versions) and current rows (open versions) arrive as two file streams, unioned
into one. Each batch adds its raw version rows to a table under its batch id, which a repeated batch
replaces; the versions table is derived from all appended rows by the same rule as the
batch job, so the streamed table equals the batch-built one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.plans.history import version_table
from stratum.sources.store import BatchTable, param_key, store_for
from stratum.sources.tables import SCHEMAS
from stratum.streaming.audit import read_file_stream

RAW_SCHEMA = ("txn_id BIGINT, quantity INT, unit_price DECIMAL(18,4), discount_pct DECIMAL(5,4), payment_status STRING, "
              "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ")


def stream_txn_versions(spark: SparkSession, source_dir: str, history_files: str | None = None,
                        current_files: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The versions table from streams of closed versions and of current rows.

    A newer current row of a transaction closes the one before it, unless its closed version has arrived."""
    src = source_dir.rstrip("/")
    history_files = history_files or f"{src}/txn_history.parq*"
    current_files = current_files or f"{src}/txns.parq*"
    store = store_for(spark, source_dir)
    key = param_key("stream_txn_versions", history_files, current_files)
    hist = read_file_stream(spark, SCHEMAS["txn_history"], history_files, files_per_batch)
    cur = read_file_stream(spark, SCHEMAS["txns"], current_files, files_per_batch).select(
        "txn_id", "quantity", "unit_price", "discount_pct", "payment_status", "valid_from",
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    changes = hist.select(*[c.split(" ")[0] for c in RAW_SCHEMA.split(", ")]).unionByName(cur)

    log = BatchTable(spark, store.location("txn_version_rows", key), RAW_SCHEMA)
    query = (changes.writeStream.foreachBatch(log.append)
             .option("checkpointLocation", store.location("_stream_checkpoints", key))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rows = log.read().dropDuplicates(["txn_id", "valid_from", "valid_to"])
    closed = rows.filter(F.col("valid_to").isNotNull())
    following = F.lead("valid_from").over(Window.partitionBy("txn_id").orderBy("valid_from"))
    opened = rows.filter(F.col("valid_to").isNull()).withColumn("valid_to", following)
    replaced = opened.filter(F.col("valid_to").isNotNull()).join(closed, ["txn_id", "valid_from"], "left_anti")
    current = opened.filter(F.col("valid_to").isNull()).drop("valid_to")
    return version_table(current, closed.unionByName(replaced))
