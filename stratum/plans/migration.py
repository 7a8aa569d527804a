"""Typed migration of loosely typed document members, and full-text keyword search."""

from __future__ import annotations

import regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.text import TERM_PATTERN, terms
from stratum.operators.ordering import with_ordinal
from stratum.plans.common import Tables, param_key
from stratum.sources.store import TableStore

_INT_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def convert_json_value(raw: Column, target: str) -> Column:
    """A raw JSON value text converted to ``target`` when it is a JSON value of that type
    (for int: a whole number within range), else NULL."""
    v = F.try_parse_json(raw)
    kind = F.schema_of_variant(v)
    if target == "string":
        return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
    if target == "boolean":
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if target in ("int", "bigint"):
        num = F.try_variant_get(v, "$", "decimal(38,10)")
        lo, hi = (-2 ** 31, 2 ** 31 - 1) if target == "int" else (-2 ** 63, 2 ** 63 - 1)
        whole = (kind.isin(*_INT_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")) & \
            (num == F.floor(num)) & num.between(lo, hi)
        return F.when(whole, num.cast(target))
    raise ValueError(f"no conversion rule for {target}")


def typed_migrate(source: DataFrame, key: str, type_map: list[tuple[str, str]]) -> DataFrame:
    """Cast raw member texts by ``type_map`` [(column, type), ...]; flag rows where a non-null raw
    value failed, listing the failed members in map order."""
    cols = [convert_json_value(F.col(c), t).alias(c) for c, t in type_map]
    failed = F.filter(F.array(*[F.when(F.col(c).isNotNull() & convert_json_value(F.col(c), t).isNull(), F.lit(c))
                                for c, t in type_map]), lambda x: x.isNotNull())
    return source.select(key, *cols, failed.alias("failed_columns"), *[F.col(c).alias(f"raw_{c}") for c, _ in type_map]) \
        .withColumn("rejected", F.size("failed_columns") > 0)


def migrate_and_write(store: TableStore, source: DataFrame, key: str, type_map: list[tuple[str, str]],
                      run_key: str) -> DataFrame:
    """Write converted rows to the target table and rejected rows with their raw values to a reject table."""
    out = typed_migrate(source, key, type_map)
    names = [c for c, _ in type_map]
    path = store.commit(out, "migrated_all", run_key)
    written = store.spark.read.parquet(path)
    store.commit(written.filter(~F.col("rejected")).select(key, *names), "migrated", run_key)
    store.commit(written.filter("rejected").select(key, "failed_columns", *[f"raw_{c}" for c in names]),
                 "migration_rejects", run_key)
    return written.select(key, *names, "rejected", "failed_columns")


# ---------------------------------------------------------------- keyword_search

def query_terms(query: str) -> list[str]:
    """Terms of a query string, tokenised like the documents (letters/digits runs, lower-cased)."""
    return list(dict.fromkeys(regex.findall(TERM_PATTERN, query.lower())))


def term_index(products: DataFrame) -> DataFrame:
    """Inverted index (term, product_id, tf) over name + category + subcategory."""
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in ("product_name", "category", "subcategory")])
    exploded = products.select("product_id", F.explode(terms(text)).alias("term"))
    return exploded.groupBy("term", "product_id").agg(F.count(F.lit(1)).alias("tf"))


def keyword_search(spark: SparkSession, source_dir: str, query: str = "quantix server") -> DataFrame:
    """All-terms match with tf-idf ranking; the term index is built and written first."""
    t = Tables(spark, source_dir)
    store = t.store()
    path = store.commit(term_index(t.products), "product_term_index", param_key("term_index"))
    index = spark.read.parquet(path)
    qterms = query_terms(query)
    n_docs = t.products.count()
    hits = index.filter(F.col("term").isin(*qterms)) if qterms else index.limit(0)
    df = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = hits.join(F.broadcast(df), "term").withColumn("w", F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df")))
    per_doc = scored.groupBy("product_id").agg(F.countDistinct("term").alias("n_terms"), F.sum("w").alias("score"))
    matched = per_doc.filter(F.col("n_terms") == len(qterms)).join(t.products.select("product_id", "product_name"),
                                                                    "product_id")
    ranked = with_ordinal(matched, [F.col("score").desc(), F.col("product_id")], "rank_no")
    return ranked.select("rank_no", "product_id", "product_name", F.col("score").cast("double"))

