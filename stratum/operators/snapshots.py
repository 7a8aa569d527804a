"""Snapshot comparison: keyed change detection and bag (multiset) differences.

Both work on hashes first: rows are reduced to (key, row hash, count) with map-side partial
aggregation, so the wide shuffle carries one small row per distinct row and partition, and only keys
whose rows disagree are expanded into column-level comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changed_columns(columns: list[str], left: str = "b", right: str = "a") -> Column:
    """Names of the columns whose values differ between struct columns ``left`` and ``right``
    (NULL equals NULL), in the given order."""
    flags = [F.when(~F.col(left)[c].eqNullSafe(F.col(right)[c]), F.lit(c)) for c in columns]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def keyed_changes(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Net change per key between two snapshots (unique keys): op I / D / U and changed columns.

    Rows identical in both snapshots are absent. ``after`` holds the values of the after snapshot
    (NULL struct for deletes)."""
    b = before.select(F.col(key).alias("_k"), F.struct(*columns).alias("b"))
    a = after.select(F.col(key).alias("_k"), F.struct(*columns).alias("a"))
    j = b.join(a, "_k", "full")
    op = F.when(F.col("b").isNull(), "I").when(F.col("a").isNull(), "D").otherwise("U")
    changed = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), changed_columns(columns)).otherwise(
        F.array().cast("array<string>"))
    out = j.select(F.col("_k").alias(key), op.alias("op"), changed.alias("changed_columns"), F.col("a").alias("after"))
    return out.filter((F.col("op") != "U") | (F.size("changed_columns") > 0))


def bag_diff(left: DataFrame, right: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Bag difference of two row sets compared per key.

    Per key, equal rows pair off copy by copy. Unpaired copies on one side only are 'only_left' /
    'only_right' with ``copies`` = surplus; when both sides keep unpaired rows, one 'differs' row
    names the differing columns of a representative pair (copies = paired-off count of those rows)
    and any remaining surplus is reported as only_left / only_right."""
    def side(df: DataFrame, n: str, row: str) -> DataFrame:
        # Hashing skips nulls, so which columns are null is hashed as well.
        h = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
        return df.groupBy(F.col(key).alias("_k"), h.alias("_h")).agg(
            F.count(F.lit(1)).alias(n), F.first(F.struct(*columns)).alias(row))

    j = side(left, "nl", "rl").join(side(right, "nr", "rr"), ["_k", "_h"], "full")
    nl, nr = F.coalesce("nl", F.lit(0)), F.coalesce("nr", F.lit(0))
    j = j.select("_k", "_h", (nl - F.least(nl, nr)).alias("ul"), (nr - F.least(nl, nr)).alias("ur"), "rl", "rr")
    per_key = j.groupBy("_k").agg(
        F.sum("ul").alias("ul"), F.sum("ur").alias("ur"),
        F.min_by(F.col("rl"), F.when(F.col("ul") > 0, F.col("_h"))).alias("b"),
        F.min_by(F.col("rr"), F.when(F.col("ur") > 0, F.col("_h"))).alias("a"))
    per_key = per_key.filter((F.col("ul") > 0) | (F.col("ur") > 0))
    both = (F.col("ul") > 0) & (F.col("ur") > 0)
    surplus = F.col("ul") - F.col("ur")
    kinds = F.array(
        F.when(both, F.struct(F.lit("differs").alias("kind"), F.least("ul", "ur").alias("copies"),
                              changed_columns(columns).alias("columns"))),
        F.when(surplus > 0, F.struct(F.lit("only_left").alias("kind"), surplus.alias("copies"),
                                     F.array().cast("array<string>").alias("columns"))),
        F.when(surplus < 0, F.struct(F.lit("only_right").alias("kind"), (-surplus).alias("copies"),
                                     F.array().cast("array<string>").alias("columns"))),
    )
    out = per_key.select(F.col("_k").alias(key), F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("r"))
    return out.select(key, "r.kind", F.col("r.copies").cast("bigint").alias("copies"), "r.columns")
