"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stratum.session import checkpoint_root


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that these edges connect to a smaller one, and for each the smallest node it is connected to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    least = np.arange(len(nodes))
    a, b = ends[:len(a)], ends[len(a):]
    while len(a):
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
        a, b = least[a], least[b]
        a, b = a[a != b], b[a != b]
    moved = np.flatnonzero(least != np.arange(len(nodes)))
    return nodes[moved], nodes[least[moved]]


def contracted(edges: DataFrame, rows: int = 1 << 20) -> DataFrame:
    """Fewer edges that connect the same nodes: those of each partition become stars, about ``rows`` at a time.

    Nothing is shuffled, so this does for edges what partial sums do for an aggregation."""

    def run(batches):
        held, n = [], 0
        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in "ab"])
            n += batch.num_rows
            if n >= rows:
                yield emit(held)
                held, n = [], 0
        if held:
            yield emit(held)

    def emit(held):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in stars(*map(np.concatenate, zip(*held)))], ["a", "b"])

    return edges.select("a", "b").mapInArrow(run, "a long, b long")


def labelled(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for all nodes of complete stars, centres included."""
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(edges: DataFrame, few: int = 1 << 20) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of ``edges`` (``a``, ``b``).

    Each round turns every node's neighbours towards the smallest of them, first the larger neighbours, then
    the smaller ones, until each component is a star around its smallest node. The smallest neighbour is
    found by an aggregation and joined back, so a node with very many neighbours does not meet in one task.
    Before edges are shuffled to be saved, each partition contracts its own. No step ever raises the sum of all
    edges' ends, and only complete stars keep it, so the rounds end when nothing changes. Number and hash of the
    edges, which tell that, are noted while they are saved. Once fewer than ``few`` edges are left, as many as each
    partition contracts at a time anyway, they are contracted together and no more rounds are needed."""
    checkpoint_root(edges.sparkSession)

    def towards_least(pairs: DataFrame) -> DataFrame:
        """``pairs`` (node, other) with each node's least neighbour or itself."""
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return pairs.join(least, "a")

    def saved(pairs: DataFrame) -> tuple[DataFrame, dict]:
        state = Observation()
        noted = contracted(pairs).distinct().observe(
            state, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")).checkpoint()
        return noted, state.get

    edges, now = saved(edges.where("a <> b"))
    before = None
    while now != before and now["n"] >= few:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = towards_least(large)
        before = now
        edges, now = saved(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                           .unionByName(small.select("a", F.col("m").alias("b"))))
    return labelled(contracted(edges.coalesce(1), few) if now["n"] < few else edges)
