"""System-versioned tables: one versions relation from current rows and closed history.

Periods are half-open ``[valid_from, valid_to)``; the current row of a key is open-ended
(``valid_to`` NULL). Period predicates are plain column filters, so they push down to the parquet
scans of both inputs; the as-of join for many probe instants is a union, a segmented count and
an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.ordering import segmented_scan

VERSION_COLUMNS = ["txn_id", "quantity", "unit_price", "discount_pct", "payment_status", "valid_from", "valid_to"]


def versions(current: DataFrame, history: DataFrame, keep_zero_length: bool = False) -> DataFrame:
    """History rows plus one open-ended row per current row; zero-length periods dropped unless kept."""
    cur = current.select(*[c for c in VERSION_COLUMNS if c != "valid_to"],
                         F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    allv = history.select(*VERSION_COLUMNS).unionByName(cur)
    if not keep_zero_length:
        allv = allv.filter(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("valid_from")))
    return allv


def active_at(t: Column) -> Column:
    """valid_from <= t < valid_to (open end counts as infinite)."""
    return (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))


def overlaps(a: Column, b: Column) -> Column:
    """Active at some instant of the closed interval [a, b]."""
    return (F.col("valid_from") <= b) & (F.col("valid_to").isNull() | (F.col("valid_to") > a))


def contained_in(a: Column, b: Column) -> Column:
    """Closed versions lying wholly inside [a, b]."""
    return (F.col("valid_from") >= a) & (F.col("valid_to") <= b) & (F.col("valid_to") > F.col("valid_from"))


def asof_join(probes: DataFrame, vers: DataFrame, key: str, probe_ts: str, value_cols: list[str]) -> DataFrame:
    """For each probe (key, ts), the values of the version valid at ts (NULL when none).

    Probes and versions are unioned and range-sorted by (key, instant), versions before probes at
    the same instant. A segmented running count of version rows gives every row the ordinal, within
    its key, of the last version starting at or before it; each probe then takes the version with
    that ordinal through an equi-join on (key, ordinal), and the period end is checked. The sort
    spreads a key with a very long history over many tasks, and the join key is fine-grained, so no
    task holds a whole key; there is no range join and no pair enumeration."""
    probe_type = F.struct(*[F.col(c) for c in probes.columns])
    p = probes.select(F.col(key).alias("_k"), F.col(probe_ts).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(0).alias("_isv"), *[F.lit(None).cast(vers.schema[c].dataType).alias(c) for c in value_cols],
                      F.lit(None).cast("timestamp_ntz").alias("_vt"), probe_type.alias("_probe"))
    v = vers.select(F.col(key).alias("_k"), F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"),
                    F.lit(1).alias("_isv"), *value_cols, F.col("valid_to").alias("_vt"),
                    F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"))
    order = [F.col("_t"), F.col("_kind"), F.col("_vt").asc_nulls_last()]  # equal starts: the longest version wins
    scanned = segmented_scan(p.unionByName(v), "_k", order, "_isv", "_a")
    hits = scanned.filter(F.col("_kind") == 1).select("_k", F.col("_a_sum").alias("_ord"), "_t", "_probe")
    starts = scanned.filter(F.col("_kind") == 0).select(
        "_k", F.col("_a_sum").alias("_ord"), F.struct(*value_cols, "_vt").alias("_v"))
    joined = hits.join(starts, ["_k", "_ord"], "left")
    valid = F.col("_v").isNotNull() & (F.col("_v._vt").isNull() | (F.col("_v._vt") > F.col("_t")))
    return joined.select("_probe.*", *[F.when(valid, F.col("_v")[c]).alias(c) for c in value_cols])
