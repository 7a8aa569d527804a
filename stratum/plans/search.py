"""Relevance search in long product texts: a stored term index with document lengths, scored by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.common import Tables, param_key

STOP_WORDS = ("a", "an", "and", "for", "in", "of", "on", "or", "the", "to", "with")
#: How fast repeated terms stop counting, and how much a text's length counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def search_terms(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Lower-cased runs of letters or digits in order, without stop words."""
    words = F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    return F.filter(words, lambda w: ~w.isin(*stop_words)) if stop_words else words


def length_index(documents: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> tuple[DataFrame, DataFrame]:
    """Of ``documents`` (id, text): postings (term, id, tf) and the number of terms of every document (id, length)."""
    split = documents.select("id", search_terms(F.col("text"), stop_words).alias("terms"))
    postings = split.select("id", F.explode("terms").alias("term")).groupBy("term", "id").agg(F.count(F.lit(1)).alias("tf"))
    return postings, split.select("id", F.size("terms").alias("length"))


def relevance(postings: DataFrame, lengths: DataFrame, terms: list[str]) -> DataFrame:
    """BM25 score of every document that holds one of ``terms``: id, matched_terms, score."""
    totals = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    hits = postings.filter(F.col("term").isin(*terms)) if terms else postings.limit(0)
    frequencies = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))  # one row per query term
    rarity = F.log(1 + (totals["n"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals["mean"] or 1.0))
    weight = rarity * (SATURATION + 1) * F.col("tf") / (F.col("tf") + norm)
    scored = hits.join(F.broadcast(frequencies), "term").join(lengths, "id")
    return scored.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("matched_terms"), F.sum(weight).alias("score"))


def specification_search(spark: SparkSession, source_dir: str, query: str = "server with auditing support",
                         stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Products whose name or specifications hold a word of ``query``, with a relevance score.

    The index is written once for each state of the tables and each stop list, and read by every search."""
    t = Tables(spark, source_dir)
    store, key = t.store(), param_key("specifications", *sorted(stop_words))
    text = F.concat("product_name", F.lit(" "), F.coalesce("specifications", F.lit("")))
    postings, lengths = length_index(t.products.select(F.col("product_id").alias("id"), text.alias("text")), stop_words)
    written = [spark.read.parquet(store.commit(df, name, key)) for df, name in
               ((postings.repartitionByRange("term").sortWithinPartitions("term"), "specification_terms"), (lengths, "specification_lengths"))]
    words = spark.range(1).select(F.array_distinct(search_terms(F.lit(query), stop_words)).alias("w")).first()["w"]
    found = relevance(*written, words)
    names = t.products.select(F.col("product_id").alias("id"), "product_name")
    return found.join(names, "id").select(F.col("id").alias("product_id"), "product_name", "matched_terms", "score")


SPECIFICATION_SEARCH_SQL = """
WITH d AS (
  SELECT product_id, product_name, list_filter(list_transform(
           regexp_extract_all(product_name || ' ' || coalesce(specifications, ''), '[\\p{L}\\p{Nd}]+'), lambda w: lower(w)),
           lambda w: w NOT IN ('a','an','and','for','in','of','on','or','the','to','with')) AS terms FROM products),
s AS (SELECT count(*) AS n, avg(len(terms)) AS mean FROM d),
h AS (
  SELECT product_id, product_name, len(terms) AS length, term, len(list_filter(terms, lambda w: w = term)) AS tf
  FROM d, (SELECT unnest(['server', 'auditing', 'support']) AS term) q WHERE list_contains(terms, term)),
f AS (SELECT term, count(*) AS df FROM h GROUP BY term)
SELECT product_id, product_name, CAST(count(*) AS INTEGER) AS matched_terms,
       sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean))) AS score
FROM h JOIN f USING (term), s GROUP BY ALL
"""
