"""Queries over system-versioned transactions (current rows in ``txns``, closed ones in ``txn_history``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.money import txn_amount
from stratum.operators import versions as V
from stratum.operators.ordering import segmented_scan
from stratum.plans.common import AMOUNT_SQL, Tables, amount_sql, param_key


def _ts(value: str) -> F.Column:
    return F.lit(dt.datetime.fromisoformat(value)).cast("timestamp_ntz")


def version_table(txns: DataFrame, history: DataFrame) -> DataFrame:
    """All versions of every transaction numbered by validity start, with amount and current flag.

    version_no is a running count per txn_id in (valid_from, valid_to) order. It comes from a
    segmented scan over a range-sorted copy rather than a window partitioned by txn_id, so a
    transaction with a very long history is numbered by many tasks, not one."""
    vers = V.versions(txns, history).withColumn("_one", F.lit(1))
    numbered = segmented_scan(vers, "txn_id", [F.col("valid_from"), F.col("valid_to").asc_nulls_last()], "_one", "_v")
    return numbered.select(
        "txn_id", F.col("_v_sum").cast("int").alias("version_no"), "quantity",
        txn_amount().alias("amount"), "payment_status", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def build_txn_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the full version table of transactions (one row per validity period)."""
    t = Tables(spark, source_dir)
    path = t.store().commit(version_table(t.txns, t.txn_history), "txn_versions", param_key("versions"))
    return spark.read.parquet(path)


_VERSIONS_SQL = """
  SELECT txn_id, quantity, unit_price, discount_pct, payment_status, valid_from, valid_to FROM txn_history
  UNION ALL
  SELECT txn_id, quantity, unit_price, discount_pct, payment_status, valid_from, CAST(NULL AS TIMESTAMP) FROM txns
"""

BUILD_TXN_VERSIONS_SQL = f"""
WITH v AS ({_VERSIONS_SQL}), k AS (SELECT * FROM v WHERE valid_to IS NULL OR valid_to <> valid_from)
SELECT txn_id, CAST(row_number() OVER (PARTITION BY txn_id ORDER BY valid_from, valid_to NULLS LAST) AS INTEGER) AS version_no,
       quantity, {AMOUNT_SQL} AS amount, payment_status, valid_from, valid_to, valid_to IS NULL AS is_current
FROM k
"""


def temporal_as_of(spark: SparkSession, source_dir: str, at: str = "2024-01-01 00:00:00") -> DataFrame:
    """FOR SYSTEM_TIME AS OF ``at``: the version of each transaction valid at that instant."""
    t = Tables(spark, source_dir)
    vers = V.versions(t.txns, t.txn_history).filter(V.active_at(_ts(at)))
    return vers.select(*V.VERSION_COLUMNS)


TEMPORAL_AS_OF_SQL = f"""
WITH v AS ({_VERSIONS_SQL})
SELECT * FROM v WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-01-01 00:00:00')
"""


def temporal_between(spark: SparkSession, source_dir: str, start: str = "2023-01-01 00:00:00",
                     end: str = "2023-12-31 23:59:59") -> DataFrame:
    """FOR SYSTEM_TIME BETWEEN: versions active at any time within [start, end], current or historical."""
    t = Tables(spark, source_dir)
    vers = V.versions(t.txns, t.txn_history).filter(V.overlaps(_ts(start), _ts(end)))
    return vers.select("txn_id", "quantity", "payment_status", "valid_from", "valid_to",
                       F.when(F.col("valid_to").isNull(), "Current").otherwise("Historical").alias("record_type"))


TEMPORAL_BETWEEN_SQL = f"""
WITH v AS ({_VERSIONS_SQL})
SELECT txn_id, quantity, payment_status, valid_from, valid_to,
       CASE WHEN valid_to IS NULL THEN 'Current' ELSE 'Historical' END AS record_type
FROM v WHERE (valid_to IS NULL OR valid_to <> valid_from) AND valid_from <= TIMESTAMP '2023-12-31 23:59:59'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2023-01-01 00:00:00')
"""


def _epoch_second(c: F.Column) -> F.Column:
    micros = F.unix_micros(c.cast("timestamp"))
    return ((micros - F.pmod(micros, F.lit(1000000))) / F.lit(1000000)).cast("bigint")


def temporal_contained_in(spark: SparkSession, source_dir: str, start: str = "2020-01-01 00:00:00",
                          end: str = "2027-01-01 00:00:00") -> DataFrame:
    """FOR SYSTEM_TIME CONTAINED IN: closed versions wholly inside [start, end], with duration in
    seconds counted as second boundaries crossed (as DATEDIFF(second, ...) does)."""
    hist = Tables(spark, source_dir).txn_history.filter(V.contained_in(_ts(start), _ts(end)))
    return hist.select("txn_id", "quantity", "payment_status", "valid_from", "valid_to",
                       (_epoch_second(F.col("valid_to")) - _epoch_second(F.col("valid_from"))).alias("duration_seconds"))


TEMPORAL_CONTAINED_IN_SQL = """
SELECT txn_id, quantity, payment_status, valid_from, valid_to,
       CAST(floor(epoch_us(valid_to) / 1000000) - floor(epoch_us(valid_from) / 1000000) AS BIGINT) AS duration_seconds
FROM txn_history WHERE valid_from >= TIMESTAMP '2020-01-01' AND valid_to <= TIMESTAMP '2027-01-01' AND valid_to > valid_from
"""


def asof_amount_at(spark: SparkSession, source_dir: str, at: str = "2025-01-01 00:00:00") -> DataFrame:
    """Each transaction's current amount beside its amount as of ``at`` (one instant: filter + join)."""
    t = Tables(spark, source_dir)
    then = V.versions(t.txns, t.txn_history).filter(V.active_at(_ts(at))).select(
        "txn_id", txn_amount().alias("amount_at_t"))
    cur = t.txns.select("txn_id", txn_amount().alias("current_amount"))
    rows = cur.join(then, "txn_id", "left")
    return rows.select("txn_id", "current_amount", "amount_at_t",
                       (~F.col("current_amount").eqNullSafe(F.col("amount_at_t"))).alias("changed"))


ASOF_AMOUNT_AT_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
a AS (SELECT txn_id, {AMOUNT_SQL} AS amount_at_t FROM v WHERE valid_from <= TIMESTAMP '2025-01-01'
      AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-01-01'))
SELECT t.txn_id, {amount_sql('t')} AS current_amount,
       a.amount_at_t, ({amount_sql('t')}) IS DISTINCT FROM a.amount_at_t AS changed
FROM txns t LEFT JOIN a ON a.txn_id = t.txn_id
"""


CHANGE_FIELDS = ["quantity", "amount", "payment_status"]


def version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change log of the versioned transactions, in the shape of a version (flashback) query: per
    version its period, operation ('I' for a transaction's first version, 'U' after) and which of
    quantity, amount and payment status differ from the previous version (NULL-safe), with the
    previous amount and status beside the new ones.

    The previous version comes from a segmented scan over a range sort on (txn_id, valid_from,
    valid_to), so a transaction with a very long history is spread over many tasks."""
    t = Tables(spark, source_dir)
    vers = V.versions(t.txns, t.txn_history).select(
        "txn_id", "valid_from", "valid_to", "quantity", txn_amount().alias("amount"), "payment_status")
    state = F.struct(*[F.col(c) for c in CHANGE_FIELDS]).alias("_state")
    scan = segmented_scan(vers.select("*", state), "txn_id", [F.col("valid_from"), F.col("valid_to").asc_nulls_last()],
                          "_state", "_v", running_sum=False)
    prev = F.col("_v_prev")
    changed = F.filter(F.array(*[F.when(prev.isNotNull() & ~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in CHANGE_FIELDS]),
                       lambda x: x.isNotNull())
    return scan.select(
        "txn_id", "valid_from", "valid_to", F.when(prev.isNull(), "I").otherwise("U").alias("operation"),
        changed.alias("changed_columns"), prev["amount"].alias("previous_amount"), "amount",
        prev["payment_status"].alias("previous_status"), "payment_status")


VERSION_CHANGES_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
k AS (SELECT txn_id, valid_from, valid_to, quantity, {AMOUNT_SQL} AS amount, payment_status FROM v
      WHERE valid_to IS NULL OR valid_to <> valid_from),
l AS (SELECT *, lag(quantity) OVER w AS pq, lag(amount) OVER w AS pa, lag(payment_status) OVER w AS ps,
             row_number() OVER w AS rn
      FROM k WINDOW w AS (PARTITION BY txn_id ORDER BY valid_from, valid_to NULLS LAST))
SELECT txn_id, valid_from, valid_to, CASE WHEN rn = 1 THEN 'I' ELSE 'U' END AS operation,
       CASE WHEN rn = 1 THEN []::VARCHAR[] ELSE list_concat(list_concat(
         CASE WHEN quantity IS DISTINCT FROM pq THEN ['quantity'] ELSE []::VARCHAR[] END,
         CASE WHEN amount IS DISTINCT FROM pa THEN ['amount'] ELSE []::VARCHAR[] END),
         CASE WHEN payment_status IS DISTINCT FROM ps THEN ['payment_status'] ELSE []::VARCHAR[] END) END AS changed_columns,
       pa AS previous_amount, amount, ps AS previous_status, payment_status
FROM l
"""


def versions_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction with two or more versions (zero-length ones included): count, first and last
    change, and calendar-day boundaries between them."""
    t = Tables(spark, source_dir)
    vers = V.versions(t.txns, t.txn_history, keep_zero_length=True)
    agg = vers.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("version_count"), F.min("valid_from").alias("first_version"),
        F.max("valid_from").alias("last_change"))
    return agg.filter(F.col("version_count") > 1).withColumn(
        "days_spanned", F.datediff(F.to_date("last_change"), F.to_date("first_version")).cast("int"))


VERSIONS_PER_KEY_SQL = f"""
WITH v AS ({_VERSIONS_SQL})
SELECT txn_id, count(*) AS version_count, min(valid_from) AS first_version, max(valid_from) AS last_change,
       CAST(date_diff('day', CAST(min(valid_from) AS DATE), CAST(max(valid_from) AS DATE)) AS INTEGER) AS days_spanned
FROM v GROUP BY txn_id HAVING count(*) > 1
"""


def history_retention(spark: SparkSession, source_dir: str, cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """Drop closed versions that ended before ``cutoff``; write the kept history as a new snapshot."""
    t = Tables(spark, source_dir)
    kept = t.txn_history.filter(F.col("valid_to") >= _ts(cutoff))
    path = t.store().commit(kept, "txn_history_retained", param_key(cutoff))
    return spark.read.parquet(path)


HISTORY_RETENTION_SQL = "SELECT * FROM txn_history WHERE valid_to >= TIMESTAMP '2023-01-01 00:00:00'"


# ---------------------------------------------------------------- revenue_restatement

def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, revenue as recorded when the month closed beside revenue as recorded now, with the number of
    transactions that were changed since (restated) or had no version yet (late).

    Each transaction has one closing instant, so its history is filtered right after an equi-join and reduced to the
    latest version that covers the instant."""
    t = Tables(spark, source_dir)
    month = F.date_trunc("month", "txn_time").cast("date")
    now = t.txns.filter(F.col("txn_time").isNotNull()).select(
        "txn_id", month.alias("month_start"), F.add_months(month, 1).cast("timestamp_ntz").alias("closed_at"),
        txn_amount().alias("amount"), F.col("valid_from").alias("since"))
    past = t.txn_history.select(F.col("txn_id"), "valid_from", "valid_to", txn_amount().alias("past_amount"))
    at_close = (past.join(now.select("txn_id", "closed_at"), "txn_id")
                .filter("valid_from <= closed_at AND (valid_to IS NULL OR closed_at < valid_to)")
                .groupBy("txn_id").agg(F.max(F.struct("valid_from", "past_amount")).alias("old")))
    rows = now.join(at_close, "txn_id", "left").withColumn(
        "is_current", F.expr("coalesce(since <= closed_at AND (old IS NULL OR since >= old.valid_from), false)"))
    rows = rows.withColumn("closing", F.when(F.col("is_current"), F.col("amount")).otherwise(F.col("old.past_amount")))
    late = ~F.col("is_current") & F.col("old").isNull()
    zero = F.lit(0).cast("decimal(28,2)")
    return rows.groupBy("month_start").agg(
        F.coalesce(F.sum("closing").cast("decimal(28,2)"), zero).alias("closing_revenue"),
        F.coalesce(F.sum("amount").cast("decimal(28,2)"), zero).alias("current_revenue"),
        F.count_if(~late & ~F.col("closing").eqNullSafe(F.col("amount"))).alias("restated_txns"),
        F.count_if(late).alias("late_txns"))


REVENUE_RESTATEMENT_SQL = f"""
WITH n AS (SELECT txn_id, CAST(date_trunc('month', txn_time) AS DATE) AS month_start,
                  date_trunc('month', txn_time) + INTERVAL 1 MONTH AS c, {AMOUNT_SQL} AS amount FROM txns WHERE txn_time IS NOT NULL),
v AS (SELECT txn_id, valid_from, valid_to, {AMOUNT_SQL} AS past FROM txn_history
      UNION ALL SELECT txn_id, valid_from, NULL, {AMOUNT_SQL} FROM txns),
o AS (SELECT n.txn_id, v.past FROM n JOIN v ON v.txn_id = n.txn_id AND v.valid_from <= n.c AND (v.valid_to IS NULL OR n.c < v.valid_to)
      QUALIFY row_number() OVER (PARTITION BY n.txn_id ORDER BY v.valid_from DESC, v.valid_to DESC NULLS FIRST) = 1)
SELECT month_start, CAST(coalesce(sum(o.past), 0) AS DECIMAL(28,2)) AS closing_revenue,
       CAST(coalesce(sum(n.amount), 0) AS DECIMAL(28,2)) AS current_revenue,
       count(*) FILTER (WHERE o.txn_id IS NOT NULL AND o.past IS DISTINCT FROM n.amount) AS restated_txns,
       count(*) FILTER (WHERE o.txn_id IS NULL) AS late_txns
FROM n LEFT JOIN o ON o.txn_id = n.txn_id GROUP BY month_start
"""
