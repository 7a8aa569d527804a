"""Sales queries against their DuckDB reference SQL at sf0.01, plus column contracts."""

import pytest

from conftest import assert_columns, assert_same_rows
from stratum.plans import sales

CASES = [
    (sales.running_totals_ranks, sales.RUNNING_TOTALS_RANKS_SQL,
     "txn_id bigint, employee_id bigint, full_name string, amount decimal(18,2), txn_time timestamp_ntz, "
     "running_total decimal(28,2), amount_rank int, previous_amount decimal(18,2), next_amount decimal(18,2), "
     "first_amount decimal(18,2), percent_rank double"),
    (sales.sales_by_employee, sales.SALES_BY_EMPLOYEE_SQL,
     "rank_no bigint, employee_id bigint, full_name string, total_sales decimal(28,2), avg_sale decimal(24,6), "
     "txn_count bigint, max_sale decimal(18,2)"),
    (sales.agg_with_partition_count, sales.AGG_WITH_PARTITION_COUNT_SQL,
     "employee_id bigint, full_name string, total_sales decimal(28,2), tx_count bigint, rows_in_partition bigint"),
    (sales.monthly_revenue, sales.MONTHLY_REVENUE_SQL,
     "year int, month int, txn_count bigint, revenue decimal(28,2), avg_amount decimal(24,6)"),
    (sales.product_summary, sales.PRODUCT_SUMMARY_SQL,
     "category string, product_count bigint, total_stock bigint, total_base_price decimal(28,4)"),
    (sales.grouping_sets_sales, sales.GROUPING_SETS_SALES_SQL,
     "department string, employee_id bigint, employee string, category string, grouping_level int, "
     "total_sales decimal(28,2)"),
    (sales.customer_cache_top, sales.CUSTOMER_CACHE_TOP_SQL,
     "rank_no bigint, customer_id bigint, customer_name string, region_code string, total_spent decimal(18,2), "
     "order_count int, last_order_date timestamp_ntz"),
    (sales.archive_yearly, sales.ARCHIVE_YEARLY_SQL,
     "year int, total_amount decimal(28,2), txn_count bigint, distinct_customers bigint"),
    (sales.quarterly_pivot, sales.QUARTERLY_PIVOT_SQL,
     "employee_id bigint, full_name string, q1 decimal(28,2), q2 decimal(28,2), q3 decimal(28,2), q4 decimal(28,2)"),
    (sales.quarterly_unpivot, sales.QUARTERLY_UNPIVOT_SQL,
     "employee_id bigint, full_name string, quarter string, amount decimal(28,2)"),
    (sales.all_transactions, sales.ALL_TRANSACTIONS_SQL,
     "txn_id bigint, txn_date date, amount decimal(18,2), customer_id bigint, product_id bigint, source string"),
    (sales.top_products_monthly, sales.TOP_PRODUCTS_MONTHLY_SQL,
     "month_start date, rank_no int, product_id bigint, product_name string, revenue decimal(28,2)"),
]


@pytest.mark.parametrize("fn,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, duck, fn, sql, cols):
    df = fn(spark, sf_dir)
    assert_columns(df, cols)
    assert_same_rows(df, duck, sql)
