"""Store for the tables the jobs write: immutable snapshots and idempotent appends.

Parquet has no MERGE/UPDATE, so a job never edits a table in place. Each write goes to its own
folder ``<root>/<table>/<key>/try-<stamp>-<uuid>``; the first attempt with a ``_SUCCESS`` marker is
the committed one and readers see nothing else. ``key`` is derived from the job's inputs and
parameters, so a rerun after a stop finds its committed output and does not write it again, and an
interrupted attempt is simply ignored. Nothing is ever deleted.

The root is ``stratum.output.dir`` when set, else a folder inside the session's checkpoint folder.
Paths go through Hadoop's FileSystem API, so the same code runs on local disk, HDFS or object stores.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.session import checkpoint_root


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get("stratum.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/stratum-tables"


def _namespace(source_dir: str) -> str:
    """A short, stable folder name for the tables derived from one source folder."""
    absolute = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", absolute.rstrip("/").split("/")[-1]) or "source"
    return f"{base}-{hashlib.sha1(absolute.encode()).hexdigest()[:10]}"


def param_key(*parts: object) -> str:
    """A folder-safe key naming one job run by its parameters."""
    text = "|".join(str(p) for p in parts)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


class TableStore:
    """Committed snapshots and appends below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def part(self, name: str) -> TableStore:
        """A store of its own below this one, for a job whose tables no other job shares."""
        return TableStore(self.spark, f"{self.root}/{name}")

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def location(self, table: str, key: str) -> str:
        return f"{self.root}/{table}/{key}"

    def committed(self, table: str, key: str) -> str | None:
        """Path of the committed attempt of (table, key), or None."""
        folder = self.location(table, key)
        fs = self._fs(folder)
        p = self._Path(folder)
        if not fs.exists(p):
            return None
        attempts = sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())
        for name in attempts:
            if fs.exists(self._Path(f"{folder}/{name}/_SUCCESS")):
                return f"{folder}/{name}"
        return None

    def commit(self, df: DataFrame, table: str, key: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as (table, key) unless that is already committed; return the committed path."""
        existing = self.committed(table, key)
        if existing:
            return existing
        path = f"{self.location(table, key)}/try-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, table: str, key: str, schema: str | StructType | None = None) -> DataFrame:
        path = self.committed(table, key)
        if path is None:
            raise FileNotFoundError(f"{table}/{key} has no committed snapshot")
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def keys(self, table: str) -> list[str]:
        folder = f"{self.root}/{table}"
        fs = self._fs(folder)
        p = self._Path(folder)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())

    def read_all(self, table: str, schema: str | StructType, prefix: str = "") -> DataFrame:
        """Union of every committed key of ``table`` starting with ``prefix`` (the appended batches of
        an append-only table)."""
        paths = [p for p in (self.committed(table, k) for k in self.keys(table) if k.startswith(prefix)) if p]
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Each committed batch is its own (possibly partitioned) root, so each is read on its own.
        frames = [self.spark.read.schema(schema).parquet(p) for p in paths]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def latest(self, table: str, prefix: str = "") -> str | None:
        """Committed path of the highest key of ``table`` starting with ``prefix``."""
        for k in reversed(self.keys(table)):
            if k.startswith(prefix):
                p = self.committed(table, k)
                if p:
                    return p
        return None


def source_identity(spark: SparkSession, source_dir: str) -> str:
    """A key that changes when a table under ``source_dir`` does.

    Each table counts with its name, bytes, number of files and time of change: two calls to the file system per
    table, however many files it has."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = []
    for status in fs.listStatus(path):
        held = fs.getContentSummary(status.getPath())
        tables.append((status.getPath().getName(), held.getLength(), held.getFileCount(), status.getModificationTime()))
    return param_key(*sorted(tables))


def store_for(spark: SparkSession, source_dir: str, identity: str | None = None) -> TableStore:
    """The store holding tables derived from ``source_dir``, or from its state named by ``identity``. Streams, which go
    on as files arrive, have no identity."""
    root = f"{output_root(spark)}/{_namespace(source_dir)}"
    return TableStore(spark, f"{root}/of-{identity}" if identity else root)


class BatchTable:
    """An append-only Parquet table that a stream writes batch by batch, in folders by ``batch_id`` and ``partition_by``.

    Spark replaces exactly the folders that a write touches, so a batch repeated after a stop takes the place of its
    first attempt. Readers see one table."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: tuple[str, ...] = ()):
        self.spark, self.path, self.schema, self.partition_by = spark, path, schema, partition_by

    def append(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *self.partition_by).parquet(self.path))

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of the batches before one."""
        schema = f"{self.schema}, batch_id BIGINT"
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], schema).drop("batch_id")
        rows = self.spark.read.schema(schema).parquet(self.path)
        return (rows if before is None else rows.filter(F.col("batch_id") < before)).drop("batch_id")
