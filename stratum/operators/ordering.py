"""Dense global row numbers without funnelling all rows through one task.

``row_number() OVER (ORDER BY ...)`` without a partition moves every row into a single partition.
``with_ordinal`` instead sorts with a range-partitioned shuffle, tags rows with
``monotonically_increasing_id`` (partition index in the upper bits, row index in the lower 33 bits),
saves that to the checkpoint folder so both passes see identical rows, then adds the exclusive prefix
sum of per-partition counts. The per-partition count table has one row per partition, so it is small
by construction and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stratum.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> DataFrame:
    """``df`` plus a column ``name`` = 1..n following ``order`` (which must be a total order)."""
    return _numbered(df.orderBy(*order), name)


def with_dense_index(df: DataFrame, name: str = "index", saved: bool = False) -> DataFrame:
    """``df`` plus a column ``name`` = 1..n in no particular order (new surrogate keys).

    Rows keep their partitions: no sort and no shuffle of the rows, only the per-partition counts. ``saved`` says
    that ``df`` only filters and projects rows of a checkpoint, which are the same in both passes without another one."""
    return _numbered(df, name, saved)


def _numbered(df: DataFrame, name: str, saved: bool = False) -> DataFrame:
    checkpoint_root(df.sparkSession)
    tagged = df.withColumn("_ord_mid", F.monotonically_increasing_id())
    if not saved:
        tagged = tagged.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_ord_mid"), 33)
    counts = tagged.groupBy(part.alias("_ord_part")).agg(F.count(F.lit(1)).alias("_ord_n"))
    before = Window.orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_ord_part", F.coalesce(F.sum("_ord_n").over(before), F.lit(0)).alias("_ord_off"))
    joined = tagged.join(F.broadcast(offsets), part == F.col("_ord_part"))
    ordinal = F.col("_ord_off") + F.col("_ord_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return joined.withColumn(name, ordinal.cast("bigint")).drop("_ord_mid", "_ord_part", "_ord_off")


def with_prior_max(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """``df`` plus ``name`` = max(value) over all rows that come before each row in ``order`` (a
    unique column); NULL for the first row.

    Same two-pass scheme as ``with_ordinal``: a range-partitioned sort saved to the checkpoint folder,
    a running max inside each partition (pandas over Arrow batches, carried across batches), and the
    exclusive prefix max of per-partition maxima, which has one row per partition and is broadcast."""
    import pandas as pd

    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(order).withColumn("_pm_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_pm_mid"), 33)
    maxima = tagged.groupBy(part.alias("_pm_part")).agg(F.max(value).alias("_pm_pmax"))
    before = Window.orderBy("_pm_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select("_pm_part", F.max("_pm_pmax").over(before).alias("_pm_prev"))
    value_type = df.schema[value].dataType

    def local_prior_max(batches):
        carry = None  # running max of the rows of this partition seen in earlier batches
        for pdf in batches:
            pdf = pdf.sort_values("_pm_mid", kind="stable")
            running = pdf[value].cummax().ffill()
            prior = running.shift(1)
            if carry is not None:
                prior = prior.where(prior > carry, carry)
            if len(running) and pd.notna(running.iloc[-1]):
                last = running.iloc[-1]
                carry = last if carry is None or last > carry else carry
            pdf["_pm_local"] = prior
            yield pdf

    schema = StructType(list(tagged.schema.fields) + [StructField("_pm_local", value_type)])
    local = tagged.mapInPandas(local_prior_max, schema)
    joined = local.join(F.broadcast(offsets), part == F.col("_pm_part"), "left")
    return joined.withColumn(name, F.greatest("_pm_local", "_pm_prev")).drop("_pm_mid", "_pm_part", "_pm_prev",
                                                                              "_pm_local")


def segmented_scan(df: DataFrame, key: str, order: list[Column], value: str, prefix: str = "scan",
                   running_sum: bool = True, total: bool = False) -> DataFrame:
    """Per ``key`` in ``order``: inclusive running sum, previous and next value, and first value of
    ``value`` (non-null), as columns ``{prefix}_sum``, ``{prefix}_prev``, ``{prefix}_next``, ``{prefix}_first``.
    With ``running_sum=False`` there is no ``{prefix}_sum`` and ``value`` may be of any type (a
    struct of coordinates, for example). ``total=True`` adds ``{prefix}_total``, the sum over all rows of the key.

    A window partitioned by ``key`` puts a hot key in one task. Here rows are range-sorted on
    (key, order), so a hot key spans many partitions. Windows run per (key, partition), and the runs
    that continue across a partition boundary are corrected from a table with one row per partition
    (first / last key, last-run sum and values), which is small by construction and is broadcast."""
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = df.orderBy(F.col(key), *order).withColumn("_sc_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_sc_mid"), 33)
    tagged = tagged.withColumn("_sc_part", part)
    w = Window.partitionBy(key, "_sc_part").orderBy("_sc_mid")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(value).over(upto) if running_sum else F.lit(0).cast("bigint")
    local = tagged.select(
        "*", running.alias("_sc_sum"), F.lag(value).over(w).alias("_sc_prev"),
        F.lead(value).over(w).alias("_sc_next"), F.first(value).over(upto).alias("_sc_first"),
        *[F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_sc_total")] * total)
    # Only a partition's last key can go on in the next one, so only that key's rows are added up: nothing is sorted again.
    # Totals need those of its first key as well.
    ends = tagged.groupBy("_sc_part").agg(F.min(key).alias("_sc_least"), F.max(key).alias("_sc_last"))
    first_row = F.col("_sc_mid").bitwiseAND(F.lit(_LOW_BITS)) == 0
    in_head = F.col(key).eqNullSafe(F.col("_sc_least")) if total else F.lit(False)
    in_tail = F.col(key).eqNullSafe(F.col("_sc_last"))
    summed = F.col(value) if running_sum else F.lit(0)
    row = F.struct(F.col(key).alias("k"), F.col(value).alias("v"))
    summary = tagged.join(F.broadcast(ends), "_sc_part").filter(first_row | in_head | in_tail).groupBy("_sc_part").agg(
        F.min_by(row, "_sc_mid").alias("head"), F.max_by(row, "_sc_mid").alias("tail"),
        F.sum(F.when(in_head, summed)).alias("head_sum"), F.sum(F.when(in_tail, summed)).alias("tail_sum"),
        F.min_by(row, F.when(in_tail, F.col("_sc_mid"))).alias("tail_first")).collect()
    parts = sorted(summary, key=lambda r: r["_sc_part"])
    totals = {}  # of the keys at the ends of partitions
    for r in parts if total else []:
        for k, part_sum in {r["head"]["k"]: r["head_sum"], r["tail"]["k"]: r["tail_sum"]}.items():
            totals[k] = part_sum if totals.get(k) is None else totals[k] + (part_sum or 0)
    fixes = []
    chain_key, chain_sum, chain_first, chain_last = None, None, None, None  # the run open at the boundary
    for i, r in enumerate(parts):
        head, tail = r["head"], r["tail"]
        cont = chain_key is not None and head["k"] == chain_key
        nxt = parts[i + 1]["head"] if i + 1 < len(parts) else None
        fixes.append((r["_sc_part"], head["k"], chain_sum if cont else None, chain_first if cont else None,
                      chain_last if cont else None, tail["k"],
                      nxt["v"] if nxt is not None and nxt["k"] == tail["k"] else None,
                      *([totals[head["k"]], totals[tail["k"]]] if total else [])))
        if head["k"] == tail["k"] and cont:  # the whole partition extends the open run
            chain_sum = chain_sum + r["tail_sum"]
        else:
            chain_sum, chain_first = r["tail_sum"], r["tail_first"]["v"]
        chain_key, chain_last = tail["k"], tail["v"]
    key_type = df.schema[key].dataType
    value_type = df.schema[value].dataType
    sum_type = local.schema["_sc_sum"].dataType
    fix_schema = StructType([
        StructField("_sc_part", local.schema["_sc_part"].dataType), StructField("_fx_head", key_type),
        StructField("_fx_off", sum_type), StructField("_fx_first", value_type), StructField("_fx_prev", value_type),
        StructField("_fx_tail", key_type), StructField("_fx_next", value_type),
        *([StructField("_fx_head_total", sum_type), StructField("_fx_tail_total", sum_type)] if total else [])])
    fix = spark.createDataFrame(fixes, fix_schema)
    j = local.join(F.broadcast(fix), "_sc_part", "left")
    at_head = F.col(key) == F.col("_fx_head")
    at_tail = F.col(key) == F.col("_fx_tail")
    upto_here = F.when(at_head & F.col("_fx_off").isNotNull(), F.col("_sc_sum") + F.col("_fx_off")).otherwise(F.col("_sc_sum"))
    sums = [upto_here.cast(sum_type).alias(f"{prefix}_sum")] if running_sum else []
    if total:
        sums.append(F.when(at_head, F.col("_fx_head_total")).when(at_tail, F.col("_fx_tail_total")).otherwise(F.col("_sc_total")).alias(f"{prefix}_total"))
    return j.select(
        *[c for c in df.columns],
        *sums,
        F.when(at_head, F.coalesce("_sc_prev", "_fx_prev")).otherwise(F.col("_sc_prev")).alias(f"{prefix}_prev"),
        F.when(at_tail, F.coalesce("_sc_next", "_fx_next")).otherwise(F.col("_sc_next")).alias(f"{prefix}_next"),
        F.when(at_head, F.coalesce("_fx_first", "_sc_first")).otherwise(F.col("_sc_first")).alias(f"{prefix}_first"))
