"""Shared pieces of the queries: table access and the transaction amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.functions.money import txn_amount
from stratum.sources.tables import read_table
from stratum.sources.store import TableStore, param_key, source_identity, store_for


class Tables:
    """Lazy, declared-schema access to the tables of one source folder: ``Tables(spark, d).txns``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)

    def store(self) -> TableStore:
        """Store for results derived from the tables as they are now: changed tables get a store of their own, so a
        finished job is found again only while its input is the same."""
        return store_for(self.spark, self.source_dir, source_identity(self.spark, self.source_dir))


def txns_with_amount(txns: DataFrame) -> DataFrame:
    return txns.withColumn("amount", txn_amount())


# DuckDB form of the transaction amount, used by the reference SQL.
AMOUNT_SQL = ("CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * "
              "(CAST(1 AS DECIMAL(1,0)) - coalesce(discount_pct, CAST(0 AS DECIMAL(5,4)))), 2) AS DECIMAL(18,2))")


def amount_sql(prefix: str = "") -> str:
    if not prefix:
        return AMOUNT_SQL
    return (f"CAST(round(CAST({prefix}.quantity AS DECIMAL(10,0)) * {prefix}.unit_price * "
            f"(CAST(1 AS DECIMAL(1,0)) - coalesce({prefix}.discount_pct, CAST(0 AS DECIMAL(5,4)))), 2) AS DECIMAL(18,2))")


__all__ = ["Tables", "txns_with_amount", "AMOUNT_SQL", "amount_sql", "param_key"]
