"""A stored sales summary that new and corrected transactions alone keep current.

Sums and counts add up, distinct customers do not. The summary is therefore stored per customer: a batch adds or takes
away there, and a reader counts the customers that are left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.money import txn_amount
from stratum.operators import versions as V
from stratum.plans.common import Tables, amount_sql, param_key
from stratum.sources.store import TableStore

KEYS = ["month_start", "category", "customer_id"]


def amounts_then_and_now(txns: DataFrame, history: DataFrame, t: Column) -> DataFrame:
    """Every transaction with its amount ``now`` and ``then``, by the version valid at ``t`` (NULL if it had none).

    Only closed versions that cover ``t`` are read from the history; a current row that began before counts as open."""
    order = F.struct("valid_from", "valid_to")
    covering = history.filter(V.active_at(t)).groupBy("txn_id").agg(F.max(F.struct(order.alias("period"), txn_amount().alias("amount"))).alias("past"))
    rows = txns.select("txn_id", "txn_time", "product_id", "customer_id", "valid_from", txn_amount().alias("now")).join(covering, "txn_id", "left")
    is_past = (F.col("valid_from") > t) | F.coalesce(F.col("past.period.valid_from") > F.col("valid_from"), F.lit(False))
    return rows.withColumn("then", F.when(is_past, F.col("past.amount")).otherwise(F.col("now")))


def summary_rows(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Sum up ``changes`` (txn_count, revenue and changed_txns of each transaction) per month, category and customer."""
    categories = products.select("product_id", "category")
    rows = changes.join(categories, "product_id", "left").withColumn("month_start", F.trunc(F.to_date("txn_time"), "month"))
    return added_up(rows)


def added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.sum("txn_count").cast("bigint").alias("txn_count"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                                   F.sum("changed_txns").cast("bigint").alias("changed_txns"))


def update_summary(store: TableStore, stored_key: str, changes: DataFrame, key: str) -> DataFrame:
    """The summary ``stored_key`` with ``changes`` added, written as ``key``. A rerun finds it and adds nothing again."""
    if store.committed("sales_summary", key) is None:
        store.commit(added_up(store.read("sales_summary", stored_key).unionByName(changes)), "sales_summary", key)
    return store.read("sales_summary", key)


def maintain_sales_summary(spark: SparkSession, source_dir: str, t: str = "2026-01-01 00:00:00") -> DataFrame:
    """Sales per month and category: the summary as of ``t``, brought up to date by what has arrived or changed since."""
    tables = Tables(spark, source_dir)
    store, stored, current = tables.store(), param_key("as of", t), param_key("since", t)
    at = F.lit(dt.datetime.fromisoformat(t)).cast("timestamp_ntz")
    rows = amounts_then_and_now(tables.txns, tables.txn_history, at)
    if store.committed("sales_summary", stored) is None:
        before = rows.filter("then IS NOT NULL").select("txn_time", "product_id", "customer_id", F.lit(1).alias("txn_count"),
                                                        F.col("then").alias("revenue"), F.lit(0).alias("changed_txns"))
        store.commit(summary_rows(before, tables.products), "sales_summary", stored)
    since = rows.filter("then IS DISTINCT FROM now").select(
        "txn_time", "product_id", "customer_id", F.col("then").isNull().cast("int").alias("txn_count"),
        (F.col("now") - F.coalesce("then", F.lit(0))).alias("revenue"), F.lit(1).alias("changed_txns"))
    per_customer = update_summary(store, stored, summary_rows(since, tables.products), current)
    return per_customer.groupBy("month_start", "category").agg(
        F.sum("txn_count").alias("txn_count"), F.sum((F.col("txn_count") > 0).cast("bigint")).alias("customers"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("changed_txns").alias("changed_txns"))


MAINTAIN_SALES_SUMMARY_SQL = f"""
WITH v AS (
  SELECT txn_id, {amount_sql()} AS amount, valid_from, valid_to FROM txn_history WHERE valid_to > TIMESTAMP '2026-01-01'
  UNION ALL SELECT txn_id, {amount_sql()}, valid_from, TIMESTAMP '9999-12-31' FROM txns),
a AS (SELECT DISTINCT ON (txn_id) txn_id, amount FROM v WHERE valid_from <= TIMESTAMP '2026-01-01' ORDER BY txn_id, valid_from DESC, valid_to DESC)
SELECT CAST(date_trunc('month', t.txn_time) AS DATE) AS month_start, p.category, count(*) AS txn_count, count(DISTINCT t.customer_id) AS customers,
       CAST(sum({amount_sql('t')}) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(CASE WHEN a.amount IS DISTINCT FROM {amount_sql('t')} THEN 1 ELSE 0 END) AS BIGINT) AS changed_txns
FROM txns t LEFT JOIN products p ON p.product_id = t.product_id LEFT JOIN a ON a.txn_id = t.txn_id GROUP BY 1, 2
"""
