"""Sales analytics: per-employee totals, running windows, monthly and category summaries, pivots.

Aggregations over ``txns`` aggregate first and join the (smaller) dimension afterwards, so the
shuffle carries one partial row per key and partition instead of every transaction; partial
(map-side) aggregation also absorbs the hot employee that holds a large share of all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.money import exact_ratio, txn_amount
from stratum.operators.ordering import segmented_scan, with_ordinal
from stratum.plans.common import AMOUNT_SQL, Tables, amount_sql, param_key
from stratum.sources.store import TableStore


def _sales(t: Tables) -> DataFrame:
    return t.txns.select("txn_id", "employee_id", "product_id", "txn_time", txn_amount().alias("amount"))


# ---------------------------------------------------------------- running_totals_ranks

def running_totals_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per employee and time order (txn_time, txn_id): running total, rank by amount, neighbours,
    first amount and percent rank of every sale.

    No window is partitioned by employee alone, which would put the hot employee (a large share of
    all rows) in one task. The time-ordered values come from a segmented scan over a range-sorted
    copy. The rank comes from counts per (employee, amount): the number of larger amounts is a
    prefix sum over those counts in descending order, joined back on (employee, amount). The same scan
    gives each employee's number of sales, so counts need no join by employee alone. The counts read
    the sorted copy as well, so transactions are scanned and joined once."""
    t = Tables(spark, source_dir)
    emp = t.employees.select("employee_id", "full_name")
    rows = _sales(t).join(emp, "employee_id").select("txn_id", "employee_id", "full_name", "amount", "txn_time")
    timed = segmented_scan(rows, "employee_id", [F.col("txn_time"), F.col("txn_id")], "amount", "t")
    counts = timed.groupBy("employee_id", "amount").agg(F.count(F.lit(1)).alias("c"))
    ranked = segmented_scan(counts, "employee_id", [F.col("amount").desc()], "c", "r", total=True).select(
        "employee_id", "amount", "c", "r_sum", "r_total")
    percent_rank = F.when(F.col("r_total") > 1, (F.col("r_total") - F.col("r_sum")) / (F.col("r_total") - 1)).otherwise(F.lit(0.0))
    zero = F.lit(0).cast("decimal(18,2)")
    out = timed.join(ranked, ["employee_id", "amount"])
    return out.select(
        "txn_id", "employee_id", "full_name", "amount", "txn_time",
        F.col("t_sum").cast("decimal(28,2)").alias("running_total"),
        (F.col("r_sum") - F.col("c") + 1).cast("int").alias("amount_rank"),
        F.coalesce("t_prev", zero).alias("previous_amount"), F.coalesce("t_next", zero).alias("next_amount"),
        F.col("t_first").alias("first_amount"), percent_rank.cast("double").alias("percent_rank"))


RUNNING_TOTALS_RANKS_SQL = f"""
WITH r AS (
  SELECT t.txn_id, t.employee_id, e.full_name, {amount_sql('t')} AS amount, t.txn_time
  FROM txns t JOIN employees e ON t.employee_id = e.employee_id)
SELECT txn_id, employee_id, full_name, amount, txn_time,
  CAST(sum(amount) OVER (PARTITION BY employee_id ORDER BY txn_time, txn_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total,
  CAST(rank() OVER (PARTITION BY employee_id ORDER BY amount DESC) AS INTEGER) AS amount_rank,
  coalesce(lag(amount) OVER (PARTITION BY employee_id ORDER BY txn_time, txn_id), 0) AS previous_amount,
  coalesce(lead(amount) OVER (PARTITION BY employee_id ORDER BY txn_time, txn_id), 0) AS next_amount,
  first_value(amount) OVER (PARTITION BY employee_id ORDER BY txn_time, txn_id) AS first_amount,
  percent_rank() OVER (PARTITION BY employee_id ORDER BY amount) AS percent_rank
FROM r
"""


# ---------------------------------------------------------------- sales_by_employee

def _employee_totals(t: Tables) -> DataFrame:
    per_emp = _sales(t).groupBy("employee_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("total_sales"),
        F.count(F.lit(1)).alias("txn_count"),
        F.max("amount").alias("max_sale"),
    )
    return per_emp.join(t.employees.select("employee_id", "full_name"), "employee_id")


def sales_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum, average, count and largest sale per employee, ranked by total (ties by employee_id)."""
    totals = _employee_totals(Tables(spark, source_dir)).withColumn(
        "avg_sale", exact_ratio("total_sales", "txn_count", 6, 24))
    ranked = with_ordinal(totals, [F.col("total_sales").desc(), F.col("employee_id")], "rank_no")
    return ranked.select("rank_no", "employee_id", "full_name", "total_sales", "avg_sale", "txn_count", "max_sale")


SALES_BY_EMPLOYEE_SQL = f"""
WITH s AS (
  SELECT t.employee_id, e.full_name, CAST(sum({amount_sql('t')}) AS DECIMAL(28,2)) AS total_sales,
         count(*) AS txn_count, max({amount_sql('t')}) AS max_sale
  FROM txns t JOIN employees e ON t.employee_id = e.employee_id GROUP BY t.employee_id, e.full_name)
SELECT row_number() OVER (ORDER BY total_sales DESC, employee_id) AS rank_no, employee_id, full_name, total_sales,
       CAST(round(CAST(total_sales AS DECIMAL(38,10)) / txn_count, 6) AS DECIMAL(24,6)) AS avg_sale, txn_count, max_sale
FROM s
"""


def agg_with_partition_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per employee total and count, plus COUNT(*) OVER (PARTITION BY employee_id) on the grouped rows.

    The window runs after grouping by employee, so each partition holds exactly one grouped row."""
    totals = _employee_totals(Tables(spark, source_dir))
    w = Window.partitionBy("employee_id")
    return totals.select(
        "employee_id", "full_name", "total_sales", F.col("txn_count").alias("tx_count"),
        F.count(F.lit(1)).over(w).alias("rows_in_partition"),
    )


AGG_WITH_PARTITION_COUNT_SQL = f"""
WITH s AS (
  SELECT t.employee_id, e.full_name, CAST(sum({amount_sql('t')}) AS DECIMAL(28,2)) AS total_sales, count(*) AS tx_count
  FROM txns t JOIN employees e ON t.employee_id = e.employee_id GROUP BY t.employee_id, e.full_name)
SELECT employee_id, full_name, total_sales, tx_count, count(*) OVER (PARTITION BY employee_id) AS rows_in_partition FROM s
"""


# ---------------------------------------------------------------- monthly_revenue

def monthly_revenue_summary(txns: DataFrame) -> DataFrame:
    """Additive monthly summary (count and sum); the average is derived, so a summary of new rows
    can be merged into an existing one with ``extend_monthly_revenue``."""
    return txns.groupBy(F.year("txn_time").alias("year"), F.month("txn_time").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(txn_amount()).cast("decimal(28,2)").alias("revenue"),
    )


def merge_monthly_revenue(existing: DataFrame, new_rows_summary: DataFrame) -> DataFrame:
    """Fold a summary of new transactions into an existing summary (sums and counts add up)."""
    both = existing.select("year", "month", "txn_count", "revenue").unionByName(
        new_rows_summary.select("year", "month", "txn_count", "revenue"))
    return both.groupBy("year", "month").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def with_monthly_average(summary: DataFrame) -> DataFrame:
    return summary.select("year", "month", "txn_count", "revenue",
                          exact_ratio("revenue", "txn_count", 6, 24).alias("avg_amount"))


def extend_monthly_revenue(store: TableStore, stored_key: str, new_txns: DataFrame, key: str) -> DataFrame:
    """The stored monthly summary ``stored_key`` with transactions added that it does not cover, written as ``key``.

    Only the summary and the new rows are read; a rerun finds the written summary."""
    merged = merge_monthly_revenue(store.read("monthly_revenue", stored_key), monthly_revenue_summary(new_txns))
    store.commit(merged, "monthly_revenue", key)
    return with_monthly_average(store.read("monthly_revenue", key))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month: written as an additive summary table, read back with the average."""
    t = Tables(spark, source_dir)
    store = t.store()
    path = store.commit(monthly_revenue_summary(t.txns), "monthly_revenue", param_key("full"))
    return with_monthly_average(spark.read.parquet(path))


MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year(txn_time) AS INTEGER) AS year, CAST(month(txn_time) AS INTEGER) AS month, count(*) AS txn_count,
       CAST(sum({AMOUNT_SQL}) AS DECIMAL(28,2)) AS revenue,
       CAST(round(CAST(sum({AMOUNT_SQL}) AS DECIMAL(38,10)) / count(*), 6) AS DECIMAL(24,6)) AS avg_amount
FROM txns GROUP BY 1, 2
"""


# ---------------------------------------------------------------- product_summary

def product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category product count, stock total and price total, materialised as a table."""
    t = Tables(spark, source_dir)
    summary = t.products.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("stock_level").cast("bigint").alias("total_stock"),
        F.sum("base_price").cast("decimal(28,4)").alias("total_base_price"),
    )
    path = t.store().commit(summary, "product_summary", param_key("full"))
    return spark.read.parquet(path)


PRODUCT_SUMMARY_SQL = """
SELECT category, count(*) AS product_count, CAST(sum(stock_level) AS BIGINT) AS total_stock,
       CAST(sum(base_price) AS DECIMAL(28,4)) AS total_base_price
FROM products GROUP BY category
"""


# ---------------------------------------------------------------- grouping_sets_sales

def grouping_sets_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales over (dept, employee, category), (dept, employee), (dept, category), (dept), (category), ().

    grouping_level is the bit mask of rolled-up columns (department 4, employee 2, category 1).
    Rolled-up columns read 'ALL'; a real NULL stays NULL, told apart by grouping(), not by value.
    Sales are summed per employee and category first, so only those sums are repeated for each set."""
    t = Tables(spark, source_dir)
    emp = t.employees.select("employee_id", "full_name", "department")
    prod = t.products.select("product_id", "category")
    sums = _sales(t).join(prod, "product_id").groupBy("employee_id", "category").agg(F.sum("amount").alias("amount"))
    rows = sums.join(emp, "employee_id")
    d, e, n, c = F.col("department"), F.col("employee_id"), F.col("full_name"), F.col("category")
    sets = [[d, e, n, c], [d, e, n], [d, c], [d], [c], []]
    agg = rows.groupingSets(sets, d, e, n, c).agg(
        F.sum("amount").cast("decimal(28,2)").alias("total_sales"),
        F.grouping("department").alias("g_d"), F.grouping("employee_id").alias("g_e"),
        F.grouping("category").alias("g_c"),
    )
    return agg.select(
        F.when(F.col("g_d") == 1, F.lit("ALL")).otherwise(d).alias("department"),
        F.when(F.col("g_e") == 1, F.lit(None).cast("bigint")).otherwise(e).alias("employee_id"),
        F.when(F.col("g_e") == 1, F.lit("ALL")).otherwise(n).alias("employee"),
        F.when(F.col("g_c") == 1, F.lit("ALL")).otherwise(c).alias("category"),
        (F.col("g_d") * 4 + F.col("g_e") * 2 + F.col("g_c")).cast("int").alias("grouping_level"),
        "total_sales",
    )


GROUPING_SETS_SALES_SQL = f"""
WITH r AS (
  SELECT e.department, t.employee_id, e.full_name, p.category, {amount_sql('t')} AS amount
  FROM txns t JOIN employees e ON t.employee_id = e.employee_id JOIN products p ON t.product_id = p.product_id)
SELECT CASE WHEN grouping(department) = 1 THEN 'ALL' ELSE department END AS department,
       CASE WHEN grouping(employee_id) = 1 THEN NULL ELSE employee_id END AS employee_id,
       CASE WHEN grouping(employee_id) = 1 THEN 'ALL' ELSE full_name END AS employee,
       CASE WHEN grouping(category) = 1 THEN 'ALL' ELSE category END AS category,
       CAST(4 * grouping(department) + 2 * grouping(employee_id) + grouping(category) AS INTEGER) AS grouping_level,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_sales
FROM r
GROUP BY GROUPING SETS ((department, employee_id, full_name, category), (department, employee_id, full_name),
                        (department, category), (department), (category), ())
"""


# ---------------------------------------------------------------- customer_cache_top

def customer_cache_top(spark: SparkSession, source_dir: str, threshold: float = 10000) -> DataFrame:
    """Customers of the cache with total_spent above ``threshold``, ranked largest first."""
    cache = Tables(spark, source_dir).customer_cache.filter(F.col("total_spent") > F.lit(threshold))
    ranked = with_ordinal(cache, [F.col("total_spent").desc(), F.col("customer_id")], "rank_no")
    return ranked.select("rank_no", "customer_id", "customer_name", "region_code", "total_spent",
                         "order_count", "last_order_date")


CUSTOMER_CACHE_TOP_SQL = """
SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id) AS rank_no, customer_id, customer_name,
       region_code, total_spent, order_count, last_order_date
FROM customer_cache WHERE total_spent > 10000
"""


# ---------------------------------------------------------------- archive_yearly

def archive_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archived amount, row count and distinct customers per year."""
    return Tables(spark, source_dir).archive_txns.groupBy("year").agg(
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("txn_count"),
        F.countDistinct("customer_id").alias("distinct_customers"),
    )


ARCHIVE_YEARLY_SQL = """
SELECT year, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS txn_count,
       count(DISTINCT customer_id) AS distinct_customers
FROM archive_txns GROUP BY year
"""


# ---------------------------------------------------------------- quarterly pivot / unpivot

def _year_bounds(year: int) -> tuple[F.Column, F.Column]:
    lo = F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz")
    hi = F.lit(dt.datetime(year + 1, 1, 1)).cast("timestamp_ntz")
    return lo, hi


def quarterly_pivot(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Each employee's sales of ``year`` cross-tabulated by quarter (explicit pivot values: no extra scan)."""
    t = Tables(spark, source_dir)
    lo, hi = _year_bounds(year)
    sales = _sales(t).filter((F.col("txn_time") >= lo) & (F.col("txn_time") < hi))
    sales = sales.withColumn("q", F.quarter("txn_time"))
    per_q = sales.groupBy("employee_id").pivot("q", [1, 2, 3, 4]).agg(F.sum("amount").cast("decimal(28,2)"))
    joined = per_q.join(t.employees.select("employee_id", "full_name"), "employee_id")
    return joined.select("employee_id", "full_name", *[F.col(str(i)).alias(f"q{i}") for i in range(1, 5)])


QUARTERLY_PIVOT_SQL = f"""
SELECT t.employee_id, e.full_name,
  CAST(sum({amount_sql('t')}) FILTER (WHERE quarter(t.txn_time) = 1) AS DECIMAL(28,2)) AS q1,
  CAST(sum({amount_sql('t')}) FILTER (WHERE quarter(t.txn_time) = 2) AS DECIMAL(28,2)) AS q2,
  CAST(sum({amount_sql('t')}) FILTER (WHERE quarter(t.txn_time) = 3) AS DECIMAL(28,2)) AS q3,
  CAST(sum({amount_sql('t')}) FILTER (WHERE quarter(t.txn_time) = 4) AS DECIMAL(28,2)) AS q4
FROM txns t JOIN employees e ON t.employee_id = e.employee_id
WHERE year(t.txn_time) = 2025 GROUP BY t.employee_id, e.full_name
"""


def unpivot_quarters(pivot: DataFrame) -> DataFrame:
    """One row per employee and quarter with a non-null amount (the inverse of the quarterly pivot)."""
    long = pivot.unpivot(["employee_id", "full_name"], ["q1", "q2", "q3", "q4"], "quarter", "amount")
    return long.filter(F.col("amount").isNotNull()).select(
        "employee_id", "full_name", F.upper("quarter").alias("quarter"), F.col("amount").cast("decimal(28,2)"))


def quarterly_unpivot(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    return unpivot_quarters(quarterly_pivot(spark, source_dir, year))


QUARTERLY_UNPIVOT_SQL = f"""
SELECT t.employee_id, e.full_name, 'Q' || CAST(quarter(t.txn_time) AS VARCHAR) AS quarter,
       CAST(sum({amount_sql('t')}) AS DECIMAL(28,2)) AS amount
FROM txns t JOIN employees e ON t.employee_id = e.employee_id
WHERE year(t.txn_time) = 2025 GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- all_transactions

def all_transactions(spark: SparkSession, source_dir: str, date_from: str = "2021-01-01",
                     date_to: str = "2022-12-31") -> DataFrame:
    """Current and archived transactions as one relation with a source label, in [date_from, date_to].

    Each branch gets its own pushable predicate (txn_time range; archive year range) before the
    union, so both scans prune at the parquet level."""
    t = Tables(spark, source_dir)
    a, b = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    lo = F.lit(dt.datetime(a.year, a.month, a.day)).cast("timestamp_ntz")
    hi = F.lit(dt.datetime(b.year, b.month, b.day) + dt.timedelta(days=1)).cast("timestamp_ntz")
    current = t.txns.filter((F.col("txn_time") >= lo) & (F.col("txn_time") < hi)).select(
        "txn_id", F.to_date("txn_time").alias("txn_date"), txn_amount().alias("amount"),
        "customer_id", "product_id", F.lit("Current").alias("source"))
    arch = t.archive_txns.filter(F.col("year").between(a.year, b.year) & F.col("month").between(1, 12))
    arch = arch.select(
        "txn_id", F.make_date("year", "month", F.lit(1)).alias("txn_date"), "amount", "customer_id",
        "product_id", F.lit("Archive").alias("source"))
    arch = arch.filter(F.col("txn_date").between(F.lit(a), F.lit(b)))
    return current.unionByName(arch)


ALL_TRANSACTIONS_SQL = f"""
SELECT * FROM (
  SELECT txn_id, CAST(txn_time AS DATE) AS txn_date, {AMOUNT_SQL} AS amount, customer_id, product_id, 'Current' AS source
  FROM txns
  UNION ALL
  SELECT txn_id, make_date(year, month, 1) AS txn_date, amount, customer_id, product_id, 'Archive' AS source
  FROM archive_txns WHERE month BETWEEN 1 AND 12)
WHERE txn_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
"""


# ---------------------------------------------------------------- top_products_monthly

def top_products_monthly(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per month (ties by product_id)."""
    t = Tables(spark, source_dir)
    monthly = _sales(t).groupBy(
        F.trunc(F.to_date("txn_time"), "month").alias("month_start"), "product_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("revenue"))
    named = monthly.join(t.products.select("product_id", "product_name"), "product_id")
    w = Window.partitionBy("month_start").orderBy(F.col("revenue").desc(), F.col("product_id"))
    ranked = named.withColumn("rank_no", F.row_number().over(w)).filter(F.col("rank_no") <= k)
    return ranked.select("month_start", F.col("rank_no").cast("int"), "product_id", "product_name", "revenue")


TOP_PRODUCTS_MONTHLY_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', t.txn_time) AS DATE) AS month_start, t.product_id, p.product_name,
         CAST(sum({amount_sql('t')}) AS DECIMAL(28,2)) AS revenue
  FROM txns t JOIN products p ON t.product_id = p.product_id GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, product_id) AS rank_no FROM m)
SELECT month_start, CAST(rank_no AS INTEGER) AS rank_no, product_id, product_name, revenue FROM r WHERE rank_no <= 10
"""


# ---------------------------------------------------------------- approximate aggregates

def approx_distinct_customers(spark: SparkSession, source_dir: str, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct customers per employee.

    ``exact`` (default) counts distinct (employee, customer) pairs in two partial aggregations, so
    every estimate meets any error bound and a hot employee is de-duplicated map-side. ``hll`` uses
    a HyperLogLog++ sketch of relative standard deviation ``rsd`` (a fixed-size buffer per group);
    its error is probabilistic, so a small group can miss a hard bound."""
    t = Tables(spark, source_dir)
    txns = t.txns.filter(F.col("employee_id").isNotNull())
    if method == "hll":
        return txns.groupBy("employee_id").agg(
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("est_customers"),
            F.count(F.lit(1)).alias("txn_count"))
    pairs = txns.groupBy("employee_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("employee_id").agg(
        F.count("customer_id").alias("est_customers"), F.sum("n").cast("bigint").alias("txn_count"))


def approx_amount_percentiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of amount per category (rank error <= n / accuracy)."""
    t = Tables(spark, source_dir)
    rows = _sales(t).join(t.products.select("product_id", "category"), "product_id")
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("p"),
    )
    return agg.select("category", "n", F.col("p")[0].cast("decimal(18,2)").alias("median_amount"),
                      F.col("p")[1].cast("decimal(18,2)").alias("p95_amount"))
