"""Physical-plan properties: no pair enumeration or row-at-a-time Python on the large tables,
predicates pushed into the parquet scans, unread columns pruned."""

import re

import pytest

from stratum.plans import  history, org, sales


def plan_of(df) -> str:
    """The physical plan as text, with scan metadata (pushed filters, read schema) untruncated."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_as_of_pushes_period_bound_into_both_inputs(spark, sf_dir):
    plan = plan_of(history.temporal_as_of(spark, sf_dir))
    assert plan.count("LessThanOrEqual(valid_from,") == 2


def test_aggregate_reads_only_needed_columns(spark, sf_dir):
    plan = plan_of(sales.sales_by_employee(spark, sf_dir))
    assert "details" not in plan and "latitude" not in plan


def test_ranks_are_not_joined_by_employee_alone(spark, sf_dir):
    plan = plan_of(sales.running_totals_ranks(spark, sf_dir))
    assert "hashpartitioning(employee_id" in plan and not re.search(r"hashpartitioning\(employee_id#\d+L?, \d+\)", plan)
