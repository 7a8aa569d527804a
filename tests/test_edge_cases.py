"""Rows at the edge of what the document, comparison and version jobs accept; all are made up for the tests."""

from pyspark.sql import functions as F

from stratum.operators.snapshots import bag_diff
from stratum.sources.store import source_identity


def test_swapped_null_and_value_differ(spark):
    left = spark.createDataFrame([(1, "x", None)], "id long, a string, b string")
    right = spark.createDataFrame([(1, None, "x")], "id long, a string, b string")
    assert [r.kind for r in bag_diff(left, right, "id", ["a", "b"]).collect()] == ["differs"]


def test_identity_follows_the_tables(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t.parquet"))
    before = source_identity(spark, str(tmp_path))
    assert source_identity(spark, str(tmp_path)) == before
    spark.range(9).withColumn("x", F.lit(1)).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert source_identity(spark, str(tmp_path)) != before
