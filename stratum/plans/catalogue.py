"""Product catalogue maintenance from the staging feed: apply I/U/D actions, MERGE with an output
report, and the net change feed between catalogue snapshots.

Snapshots are never edited in place: every job writes a new committed snapshot keyed by its inputs,
so a rerun after a stop finds the same snapshot instead of applying the feed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.ordering import with_dense_index
from stratum.operators.snapshots import keyed_changes
from stratum.plans.common import Tables, param_key

CATALOGUE_COLUMNS = ["product_id", "product_name", "category", "base_price", "cost_price", "is_discontinued"]
FEED_ID_PATTERN = r"^(?i)EXT-([0-9]+)$"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Unprocessed feed rows (verbatim repeats once) with parsed key, normalised action and a reason
    for rows that must be quarantined ('id', 'action', 'price'; NULL for usable rows)."""
    rows = feed.filter(F.col("processed") == F.lit(False)).distinct()
    ext = F.trim(F.col("external_product_id"))
    digits = F.regexp_extract(ext, FEED_ID_PATTERN, 1)
    key = F.when(ext.rlike(FEED_ID_PATTERN), digits.try_cast("bigint"))
    action = F.upper(F.trim(F.col("action_code")))
    rows = rows.withColumn("product_key", key).withColumn("action", action)
    reason = (F.when(F.col("product_key").isNull(), "id")
              .when(F.col("action").isNull() | ~F.col("action").isin("I", "U", "D"), "action")
              .when(F.col("price") < 0, "price"))
    return rows.withColumn("reason", reason)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The winning feed row per key: latest imported_at, ties to the highest source_id.

    A max over a struct is a partial aggregate, so a key with many feed rows is combined map-side."""
    best = F.max(F.struct("imported_at", "source_id", "action", "product_name", "category", "price")).alias("w")
    return rows.groupBy("product_key").agg(best).select("product_key", "w.*")


def apply_feed(products: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply winning actions: D removes, U/I on an existing key update (NULL feed values keep the old
    value), U/I on an absent key insert with the feed's fields."""
    p = products.select(*CATALOGUE_COLUMNS)
    j = p.join(winners, p["product_id"] == winners["product_key"], "full")
    exists = F.col("product_id").isNotNull()
    keep = (F.col("action").isNull() & exists) | (F.col("action").isin("I", "U"))
    j = j.filter(keep)
    return j.select(
        F.coalesce(F.col("product_id"), F.col("product_key")).alias("product_id"),
        F.coalesce(winners["product_name"], p["product_name"]).alias("product_name"),
        F.coalesce(winners["category"], p["category"]).alias("category"),
        F.coalesce(F.col("price"), F.col("base_price")).cast("decimal(18,4)").alias("base_price"),
        "cost_price", "is_discontinued")


def apply_product_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the staging feed to the catalogue: new catalogue snapshot, quarantine of invalid feed rows
    with reasons, and a feed snapshot with the consumed rows marked processed."""
    t = Tables(spark, source_dir)
    store = t.store()
    key = param_key("apply_product_feed")
    path = store.committed("catalogue", key)
    if path is None:
        parsed = parse_feed(t.etl_feed)
        good = parsed.filter(F.col("reason").isNull())
        store.commit(parsed.filter(F.col("reason").isNotNull()).drop("product_key", "action"), "feed_quarantine", key)
        consumed = good.select("source_id").distinct().withColumn("_used", F.lit(True))
        feed = t.etl_feed.join(consumed, "source_id", "left").withColumn(
            "processed", F.col("processed") | F.coalesce(F.col("_used"), F.lit(False))).drop("_used")
        store.commit(feed, "etl_feed_processed", key)
        path = store.commit(apply_feed(t.products, latest_per_key(good)), "catalogue", key)
    return spark.read.parquet(path)


def merge_product_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """MERGE the latest unprocessed feed row per key into the catalogue with an OUTPUT report.

    action_code is ignored: keys in the catalogue are updated, others inserted under new ids above
    the current maximum (dense, numbered per partition without a sort). Fails when a key keeps two source rows."""
    t = Tables(spark, source_dir)
    parsed = parse_feed(t.etl_feed).filter(F.col("product_key").isNotNull() & (F.col("price") >= 0))
    top = parsed.groupBy("product_key").agg(F.max(F.struct("imported_at", "source_id")).alias("m"))  # no time is the earliest
    latest = F.col("imported_at").eqNullSafe(F.col("m.imported_at")) & (F.col("source_id") == F.col("m.source_id"))
    src = parsed.join(top, "product_key").filter(latest)
    dup = src.groupBy("product_key").count().filter("count > 1")
    if not dup.isEmpty():
        raise ValueError("MERGE source holds two rows for one key")
    prods = t.products.select(*CATALOGUE_COLUMNS)
    j = src.select("product_key", F.col("product_name").alias("new_name"), F.col("category").alias("new_category"),
                   F.col("price").alias("new_price")).join(
        prods, F.col("product_key") == prods["product_id"], "left")
    max_id = t.products.agg(F.max("product_id")).first()[0] or 0
    ins = with_dense_index(j.filter(F.col("product_id").isNull()), "_n") \
        .withColumn("product_id", (F.col("_n") + F.lit(max_id)).cast("bigint")).drop("_n") \
        .withColumn("action", F.lit("INSERT"))
    upd = j.filter(F.col("product_id").isNotNull()).withColumn("action", F.lit("UPDATE"))
    store = t.store()
    key = param_key("merge_product_output", max_id)
    # New ids are settled by one write, from which the catalogue and the report are both derived.
    changes = spark.read.parquet(store.commit(upd.unionByName(ins).drop("m"), "merge_changes", key))
    report = changes.select(
        "action", F.col("product_key").alias("source_key"), "product_id", "new_name",
        F.when(F.col("action") == "UPDATE", F.col("product_name")).alias("old_name"),
        F.col("new_price").cast("decimal(18,4)").alias("new_price"),
        F.when(F.col("action") == "UPDATE", F.col("base_price")).alias("old_price"))
    if store.committed("merge_report", key) is None:
        changed = changes.select("product_id", F.col("new_name").alias("product_name"),
                                 F.col("new_category").alias("category"),
                                 F.col("new_price").cast("decimal(18,4)").alias("base_price"),
                                 F.when(F.col("action") == "UPDATE", F.col("cost_price")).alias("cost_price"),
                                 F.when(F.col("action") == "UPDATE", F.col("is_discontinued")).alias("is_discontinued"))
        merged = prods.join(changed.select("product_id"), "product_id", "left_anti").unionByName(changed)
        store.commit(merged, "catalogue_merged", key)
    return spark.read.parquet(store.commit(report, "merge_report", key))


def change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net change per product between the catalogue and the catalogue after applying the feed."""
    t = Tables(spark, source_dir)
    after = apply_product_feed(spark, source_dir)
    cols = ["product_name", "category", "base_price", "cost_price", "is_discontinued"]
    diff = keyed_changes(t.products, after, "product_id", cols)
    return diff.select("product_id", "op", "changed_columns", F.col("after.product_name").alias("product_name"),
                       F.col("after.base_price").alias("base_price"))
