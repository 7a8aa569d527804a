"""Migration of whole tables: untyped extracts into typed targets, and proof that a copy equals its source.

A type map says what each column must become. Values that do not fit are set aside, never their rows. Copies are
verified by checksums of key ranges, so only ranges that differ are compared row by row.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.wellformed import well_formed_json, well_formed_xml
from stratum.sources.store import TableStore
from stratum.sources.tables import SCHEMAS


class Target(NamedTuple):
    """What a column becomes: a Spark type and, for text, at most ``length`` characters or a ``format`` (json, xml)."""

    type: str
    length: int | None = None
    format: str | None = None


#: Most characters of the text columns that have a limit, by column name.
TEXT_LIMITS = {
    "action_code": 1, "region_code": 10, "payment_status": 20,
    "department": 50, "category": 50, "subcategory": 50, "event_type": 50, "external_product_id": 50,
    "full_name": 100, "email": 100, "job_title": 100, "position_title": 100, "customer_name": 100, "table_name": 100,
    "record_id": 100, "changed_by": 100, "product_name": 200,
}
DOCUMENTS = {"employee_data": "xml", "details": "json", "old_values": "json", "new_values": "json", "session_context": "json"}
TYPE_MAP = {
    table: {c: Target(kind.lower(), TEXT_LIMITS.get(c), DOCUMENTS.get(c)) for c, kind in (f.split(" ") for f in schema.split(", "))}
    for table, schema in SCHEMAS.items()
}
REJECTS = "rejected_values"


def converted(value: Column, target: Target) -> Column:
    """A text as its target type, NULL where it does not fit. Nothing is trimmed or rounded to make it fit."""
    if target.type == "string":
        fits = F.length(value) <= target.length if target.length else F.lit(True)
        if target.format:
            fits = fits & {"json": well_formed_json, "xml": well_formed_xml}[target.format](value)
        return F.when(fits, value)
    made = value.try_cast(target.type)
    if digits := re.fullmatch(r"decimal\((\d+),(\d+)\)", target.type):  # a cast rounds; a value with more decimals must not
        made = F.when(value.try_cast(f"decimal(38,{38 - int(digits[1]) + int(digits[2])})") == made, made)
    return F.when(value == F.trim(value), made)


def typed_copy(extract: DataFrame, targets: dict[str, Target]) -> DataFrame:
    """``extract`` in its target types, with the raw text of values that do not fit in ``rejected_values``."""
    typed = extract.select(*[F.col(c).alias(f"_raw_{c}") for c in targets], *[converted(F.col(c), t).alias(c) for c, t in targets.items()])
    failed = [F.when(F.col(c).isNull() & F.col(f"_raw_{c}").isNotNull(), F.struct(
        F.lit(c).alias("column_name"), F.col(f"_raw_{next(iter(targets))}").alias("row_key"), F.col(f"_raw_{c}").alias("raw_value"))) for c in targets]
    return typed.select(*targets, F.array_compact(F.array(*failed)).alias(REJECTS))


def migrate(store: TableStore, extracts: dict[str, DataFrame], run_key: str, type_map: dict[str, dict[str, Target]] = TYPE_MAP) -> DataFrame:
    """Write every extract in its target types, and all rejected values with table, column, row key and raw text.

    Each extract is read once. Returns one row per table and column: row_count, null_count (of the source) and
    rejected_count, also for empty tables."""
    counts, rejects = [], []
    for name, extract in extracts.items():
        targets = type_map[name]
        written = store.spark.read.parquet(store.commit(typed_copy(extract, targets), f"migrated_{name}", run_key))
        filled = written.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(c) for c in targets])
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled")) for c in targets])
        counts.append(filled.select(F.lit(name).alias("table_name"), "row_count", F.inline(columns)))
        rejects.append(written.select(F.lit(name).alias("table_name"), F.inline(REJECTS)))
    rejected = store.spark.read.parquet(store.commit(reduce(DataFrame.unionByName, rejects), "migration_rejected_values", run_key))
    per_column = rejected.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("rejected"))
    rejected_count = F.coalesce("rejected", F.lit(0))
    return reduce(DataFrame.unionByName, counts).join(per_column, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "row_count", (F.col("row_count") - F.col("filled") - rejected_count).alias("null_count"),
        rejected_count.alias("rejected_count"))


# ---------------------------------------------------------------- verification

def key_range(key: str, size: int) -> Column:
    """key / size, rounded down, without the rounding of large keys that a division of doubles brings."""
    return ((F.col(key) - F.pmod(F.col(key), F.lit(size))) / size).cast("bigint").alias("range_no")


def range_checksums(table: DataFrame, key: str, keys_per_range: int) -> DataFrame:
    """range_no, column_name, checksum: equal rows in any order give equal sums. The key's own sum covers the keys alone."""
    def checksum(c: str) -> Column:
        parts = [F.col(key)] if c == key else [F.col(key), F.col(c), F.col(c).isNull()]
        hashed = F.xxhash64(*parts)
        # The exact sum of the hashes. Their halves add up as whole numbers without overflow, far cheaper than decimals.
        high, low = F.sum(F.shiftright(hashed, 32)), F.sum(hashed.bitwiseAND(F.lit(2**32 - 1)))
        return (high.cast("decimal(38,0)") * F.lit(2**32).cast("decimal(10,0)") + low).cast("decimal(38,0)").alias(c)

    sums = table.groupBy(key_range(key, keys_per_range)).agg(*[checksum(c) for c in table.columns])
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("checksum")) for c in table.columns])
    return sums.select("range_no", F.inline(columns))


def differing_cells(store: TableStore, name: str, source: DataFrame, copy: DataFrame, run_key: str, keys_per_range: int = 10_000) -> DataFrame:
    """Compare a table with its copy (same columns, a unique whole-number key first): one row per cell that differs.

    Writes the checksums of both sides, then reads rows of those key ranges only whose checksums differ. Cells are
    range_no, key, column_name, source_value, copy_value; a key on one side only is one differing cell, of the key column."""
    key = source.columns[0]
    sides = [store.spark.read.parquet(store.commit(range_checksums(side, key, keys_per_range), f"checksums_{label}_{name}", run_key))
             for label, side in (("source", source), ("copy", copy))]
    ranges = sides[0].withColumnRenamed("checksum", "of_source").join(sides[1], ["range_no", "column_name"], "full").filter(
        ~F.col("of_source").eqNullSafe(F.col("checksum"))).select("range_no").distinct()
    # Saved, so the size of this list is known before rows are read: a short one goes to the rows, not the rows to it.
    differing = store.spark.read.parquet(store.commit(ranges, f"differing_ranges_{name}", run_key))
    return store.spark.read.parquet(store.commit(compared_rows(source, copy, differing, keys_per_range), f"differing_cells_{name}", run_key))


def compared_rows(source: DataFrame, copy: DataFrame, ranges: DataFrame, keys_per_range: int) -> DataFrame:
    """The cells that differ in the key ranges listed in ``ranges`` (range_no)."""
    key, others = source.columns[0], source.columns[1:]

    def rows(side: DataFrame, label: str) -> DataFrame:
        held = side.select(key_range(key, keys_per_range), F.col(key).alias("key"), F.struct(*side.columns).alias(label))
        return held.join(ranges, "range_no", "left_semi")

    both = rows(source, "s").join(rows(copy, "c"), ["range_no", "key"], "full")
    one_sided = F.col("s").isNull() | F.col("c").isNull()

    def cell(c: str, differs: Column) -> Column:
        return F.when(differs, F.struct(F.lit(c).alias("column_name"), F.col("s")[c].cast("string").alias("source_value"),
                                        F.col("c")[c].cast("string").alias("copy_value")))

    cells = F.array(cell(key, one_sided), *[cell(c, ~one_sided & ~F.col("s")[c].eqNullSafe(F.col("c")[c])) for c in others])
    return both.select("range_no", "key", F.inline(F.array_compact(cells)))


def verify_copies(store: TableStore, pairs: dict[str, tuple[DataFrame, DataFrame]], run_key: str) -> DataFrame:
    """Per table, key range and column that differ between source and copy: differing cells and the first key."""
    reports = [differing_cells(store, name, source, copy, run_key).groupBy("range_no", "column_name").agg(
        F.count(F.lit(1)).alias("differing_cells"), F.min("key").alias("first_key")).withColumn("table_name", F.lit(name))
        for name, (source, copy) in pairs.items()]
    return reduce(DataFrame.unionByName, reports).select("table_name", "range_no", "column_name", "differing_cells", "first_key")
