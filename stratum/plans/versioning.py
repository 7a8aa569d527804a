"""The versioning write: audited changes applied to system-versioned transactions.

Each change closes a transaction's open version; an update opens the next one. Changes of a transaction build on each
other, since an update without a status of its own keeps the one before it. Running counts over the sorted changes
replace a loop: how many statuses were given so far names the status in force, and how many deletes came before
tells whether a version is still open. A transaction with very many changes is thus handled by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import jsonlax
from stratum.operators import versions as V
from stratum.operators.ordering import segmented_scan
from stratum.plans.common import Tables, param_key
from stratum.sources.store import TableStore

_KEPT = ["quantity", "unit_price", "discount_pct"]
_DELETE = 1 << 40  # one delete in the running count; the lower bits count statuses


def audited_changes(event_log: DataFrame, table: str = "Sales.Transactions") -> DataFrame:
    """Updates and deletes of one table, one row per log_id: txn_id, status given (NULL if none), is_delete."""
    rows = event_log.filter((F.col("table_name") == table) & F.col("event_type").isin("UPDATE", "DELETE"))
    return rows.dropDuplicates(["log_id"]).select(
        "log_id", "event_time", F.trim("record_id").alias("record_id"), F.trim("record_id").try_cast("bigint").alias("txn_id"),
        (F.col("event_type") == "DELETE").alias("is_delete"),
        F.when(F.col("event_type") == "UPDATE", jsonlax.scalar(jsonlax.parse("new_values"), "$.status")).alias("status"))


def apply_changes(store: TableStore, txns: DataFrame, history: DataFrame, changes: DataFrame, run_key: str) -> tuple[DataFrame, DataFrame]:
    """Apply ``changes`` to the open versions in ``txns``; write and return the new current rows and the new history.

    A change is rejected, with its reason, when it has no time ('time'), when its transaction is unknown or was deleted
    before it ('closed'), or when it is older than the version it would close ('early'). Everything is derived from
    the tables before the changes and committed under ``run_key``, so a rerun applies no change twice."""
    spark = store.spark
    outputs = ["changed_txns", "changed_history", "rejected_changes"]
    if not all(store.committed(name, run_key) for name in outputs):
        start = txns.select("txn_id", "valid_from", F.col("payment_status").alias("old_status"), *_KEPT)
        judged = changes.join(start, "txn_id", "left").withColumn(
            "reason", F.when(F.col("event_time").isNull(), "time").when(F.col("valid_from").isNull(), "closed")
            .when(F.col("event_time") < F.col("valid_from"), "early"))
        order = [F.col("event_time"), F.col("log_id")]
        walked = segmented_scan(judged.filter("reason IS NULL"), "txn_id", order, "event_time", "at", running_sum=False)
        step = F.when(F.col("is_delete"), F.lit(_DELETE)).otherwise(F.col("status").isNotNull().cast("bigint"))
        counted = segmented_scan(walked.drop("at_first").withColumn("step", step), "txn_id", order, "step", "n")
        deleted_before = F.floor((F.col("n_sum") - F.col("step")) / F.lit(_DELETE)) > 0
        counted = counted.withColumn("reason", F.when(deleted_before, "closed")).withColumn("given", F.col("n_sum") % F.lit(_DELETE))
        path = store.commit(counted.drop("n_prev", "n_next", "n_first", "n_sum", "step"), "judged_changes", run_key)
        judged_late = spark.read.parquet(path)
        accepted = judged_late.filter("reason IS NULL")

        rejected = judged.filter("reason IS NOT NULL").unionByName(judged_late.filter("reason IS NOT NULL").select(*judged.columns))
        store.commit(rejected.select("log_id", "record_id", "event_time", "is_delete", "status", "reason"), outputs[2], run_key)

        given = accepted.filter("status IS NOT NULL").select("txn_id", "given", F.col("status").alias("last_status"))
        opened = accepted.filter("NOT is_delete").join(given, ["txn_id", "given"], "left").select(
            "txn_id", *_KEPT, F.when(F.col("given") > 0, F.col("last_status")).otherwise(F.col("old_status")).alias("payment_status"),
            F.col("event_time").alias("valid_from"), F.col("at_next").alias("valid_to"))
        first = accepted.filter("at_prev IS NULL").select("txn_id", F.col("event_time").alias("valid_to"))
        closed = txns.join(first, "txn_id").select(*V.VERSION_COLUMNS)
        store.commit(history.select(*V.VERSION_COLUMNS).unionByName(closed).unionByName(opened.filter("valid_to IS NOT NULL")),
                     outputs[1], run_key)
        latest = opened.filter("valid_to IS NULL").select("txn_id", F.col("payment_status").alias("new_status"), F.col("valid_from").alias("new_from"))
        untouched = txns.join(first, "txn_id", "left_anti")
        updated = txns.join(latest, "txn_id").withColumn("payment_status", F.col("new_status")).withColumn("valid_from", F.col("new_from"))
        store.commit(untouched.unionByName(updated.select(*txns.columns)), outputs[0], run_key)
    return store.read(outputs[0], run_key), store.read(outputs[1], run_key)


def numbered_versions(current: DataFrame, history: DataFrame) -> DataFrame:
    """All versions with a duration, each transaction's numbered from 1 by start, the open one last."""
    rows = V.versions(current, history).withColumn("_one", F.lit(1))
    numbered = segmented_scan(rows, "txn_id", [F.col("valid_from"), F.col("valid_to").asc_nulls_last()], "_one", "_v")
    return numbered.select("txn_id", F.col("_v_sum").cast("int").alias("version_no"), *_KEPT, "payment_status", "valid_from", "valid_to")


def apply_txn_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the audit log's updates and deletes to the versioned transactions; return every version afterwards."""
    t = Tables(spark, source_dir)
    store = t.store().part("apply_txn_changes")
    return numbered_versions(*apply_changes(store, t.txns, t.txn_history, audited_changes(t.event_log), param_key("audited")))


APPLY_TXN_CHANGES_SQL = f"""
WITH c AS (
  SELECT DISTINCT ON (log_id) log_id, event_time, event_type = 'DELETE' AS del, TRY_CAST(trim(record_id) AS BIGINT) AS txn_id,
         CASE WHEN event_type = 'UPDATE' AND json_valid(new_values) THEN json_extract_string(new_values, '$.status') END AS status
  FROM event_log WHERE table_name = 'Sales.Transactions' AND event_type IN ('UPDATE', 'DELETE')),
e AS (
  SELECT c.*, t.payment_status AS old, t.quantity, t.unit_price, t.discount_pct, t.valid_from AS base,
         coalesce(sum(CAST(del AS INT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS deleted
  FROM c JOIN txns t ON t.txn_id = c.txn_id WHERE event_time >= t.valid_from
  WINDOW w AS (PARTITION BY c.txn_id ORDER BY event_time, log_id)),
a AS (
  SELECT *, lead(event_time) OVER w AS next_time, row_number() OVER w AS n,
         coalesce(last_value(status IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), old) AS now
  FROM e WHERE deleted = 0 WINDOW w AS (PARTITION BY txn_id ORDER BY event_time, log_id)),
v AS (
  SELECT txn_id, quantity, unit_price, discount_pct, payment_status, valid_from, valid_to FROM txn_history
  UNION ALL
  SELECT t.txn_id, t.quantity, t.unit_price, t.discount_pct, t.payment_status, t.valid_from, a.event_time
  FROM txns t LEFT JOIN a ON a.txn_id = t.txn_id AND a.n = 1
  UNION ALL
  SELECT txn_id, quantity, unit_price, discount_pct, now, event_time, next_time FROM a WHERE NOT del)
SELECT txn_id, CAST(row_number() OVER (PARTITION BY txn_id ORDER BY valid_from, valid_to NULLS LAST) AS INTEGER) AS version_no,
       quantity, unit_price, discount_pct, payment_status, valid_from, valid_to
FROM v WHERE valid_to IS NULL OR valid_to <> valid_from
"""
