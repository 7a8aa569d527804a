"""Catalogue and load jobs: references where DuckDB states the result, laws and reruns elsewhere."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_columns
from stratum.plans import catalogue as C
from stratum.plans.common import Tables


def test_apply_product_feed_and_change_feed_law(spark, sf_dir):
    after = C.apply_product_feed(spark, sf_dir)
    assert_columns(after, "product_id bigint, product_name string, category string, base_price decimal(18,4), "
                          "cost_price decimal(18,4), is_discontinued boolean")
    assert after.count() == after.select("product_id").distinct().count()
    feed = C.change_feed(spark, sf_dir)
    assert_columns(feed, "product_id bigint, op string, changed_columns array<string>, product_name string, "
                         "base_price decimal(18,4)")
    # Law: before + change feed reproduces after.
    before = Tables(spark, sf_dir).products
    deleted = feed.filter("op = 'D'").select("product_id")
    rebuilt_ids = before.select("product_id").join(deleted, "product_id", "left_anti").unionByName(
        feed.filter("op = 'I'").select("product_id"))
    assert sorted(r.product_id for r in rebuilt_ids.collect()) == sorted(r.product_id for r in after.collect())
    cur = {r.product_id: (r.product_name, r.base_price) for r in after.collect()}
    for r in feed.filter("op != 'D'").collect():
        assert cur[r.product_id] == (r.product_name, r.base_price)


def test_merge_product_output(spark, sf_dir, duck):
    df = C.merge_product_output(spark, sf_dir)
    assert_columns(df, "action string, source_key bigint, product_id bigint, new_name string, old_name string, "
                       "new_price decimal(18,4), old_price decimal(18,4)")
    rows = df.collect()
    assert len({r.source_key for r in rows}) == len(rows)
    max_id = duck.execute("select max(product_id) from products").fetchone()[0]
    ins = sorted(r.product_id for r in rows if r.action == "INSERT")
    assert ins == list(range(max_id + 1, max_id + 1 + len(ins)))
    assert all(r.product_id == r.source_key for r in rows if r.action == "UPDATE")
