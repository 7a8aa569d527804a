"""Declared schemas of the operational tables and a loader that reads them by name.

Tables are parquet, one folder (or file) per table under a source folder. Reading always uses the
declared schema, so a drifting file fails loudly instead of silently changing types, and Spark
never has to infer anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "employees": (
        "employee_id BIGINT, manager_id BIGINT, full_name STRING, email STRING, department STRING, "
        "job_title STRING, salary DECIMAL(18,2), hire_date DATE, termination_date DATE, "
        "clearance_level INT, employee_data STRING, created_at TIMESTAMP_NTZ, modified_at TIMESTAMP_NTZ"
    ),
    "org_chart": "org_node STRING, employee_id BIGINT, position_title STRING, department STRING",
    "products": (
        "product_id BIGINT, product_name STRING, category STRING, subcategory STRING, "
        "base_price DECIMAL(18,4), cost_price DECIMAL(18,4), specifications STRING, stock_level INT, "
        "reorder_point INT, is_discontinued BOOLEAN, created_at TIMESTAMP_NTZ"
    ),
    "txns": (
        "txn_id BIGINT, employee_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, "
        "unit_price DECIMAL(18,4), discount_pct DECIMAL(5,4), txn_time TIMESTAMP_NTZ, latitude DOUBLE, "
        "longitude DOUBLE, details STRING, payment_status STRING, valid_from TIMESTAMP_NTZ"
    ),
    "txn_history": (
        "txn_id BIGINT, quantity INT, unit_price DECIMAL(18,4), discount_pct DECIMAL(5,4), "
        "payment_status STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    ),
    "customer_cache": (
        "customer_id BIGINT, customer_name STRING, email STRING, region_code STRING, "
        "last_order_date TIMESTAMP_NTZ, total_spent DECIMAL(18,2), order_count INT"
    ),
    "event_log": (
        "log_id BIGINT, event_time TIMESTAMP_NTZ, event_type STRING, table_name STRING, record_id STRING, "
        "old_values STRING, new_values STRING, changed_by STRING, session_context STRING, severity INT"
    ),
    "sensitive_data": (
        "data_id BIGINT, employee_id BIGINT, ssn STRING, credit_card STRING, bank_account STRING, "
        "salary DECIMAL(18,2), confidential_note STRING, encryption_date TIMESTAMP_NTZ"
    ),
    "archive_txns": (
        "txn_id BIGINT, year INT, month INT, day INT, amount DECIMAL(18,2), customer_id BIGINT, "
        "product_id BIGINT, region_code STRING, archive_date DATE"
    ),
    "etl_feed": (
        "source_id BIGINT, external_product_id STRING, product_name STRING, category STRING, "
        "price DECIMAL(18,4), action_code STRING, processed BOOLEAN, imported_at TIMESTAMP_NTZ"
    ),
    "partitioned_sales": (
        "sale_id BIGINT, sale_year INT, sale_month INT, customer_id BIGINT, product_id BIGINT, "
        "amount DECIMAL(18,2), quantity INT"
    ),
    "territories": (
        "territory_id INT, territory_name STRING, ring INT, vertex_seq INT, latitude DOUBLE, longitude DOUBLE"
    ),
}

# The tables a load verification counts, in load order.
LOADED_TABLES = [
    "employees", "org_chart", "products", "txns", "txn_history", "customer_cache", "event_log",
    "sensitive_data", "archive_txns", "etl_feed", "partitioned_sales", "territories",
]


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (``<dir>/<name>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
