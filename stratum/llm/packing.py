"""Packing documents into bins of a fixed length by conflict-constrained best fit.

Each piece goes into the fullest bin that still has room for it and that it may join. A bin takes one document of
each cluster of duplicates and at most ``per_source`` pieces from one source, which its bitmaps record."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.similarity import similar_groups
from stratum.llm.texts import documents
from stratum.session import checkpoint_root


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each piece, largest pieces first. A null source or cluster never conflicts.

    Open bins are kept in order of the room they have left. The search starts at the first that has room enough
    and goes on to the next larger until one is compatible, so the bin found is the tightest possible."""
    source_bit = {s: i * per_source for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None and s == s))}
    cluster_bit = {c: i for i, c in enumerate(dict.fromkeys(c for c in clusters if c is not None and c == c))}
    room: list[tuple[int, int]] = []
    bins: list[list[int]] = []  # bitmap of sources (``per_source`` bits each), bitmap of clusters
    chosen, offsets = [0] * len(sizes), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        source, cluster = source_bit.get(sources[i]), cluster_bit.get(clusters[i])
        full = 1 << (source + per_source - 1) if source is not None else 0
        own = 1 << cluster if cluster is not None else 0
        at = bisect_left(room, (sizes[i], -1))
        while at < len(room) and (bins[room[at][1]][0] & full or bins[room[at][1]][1] & own):
            at += 1
        if at < len(room):
            left, k = room.pop(at)
        else:
            left, k = capacity, len(bins)
            bins.append([0, 0])
        if source is not None:
            held = bins[k][0] >> source & ((1 << per_source) - 1)
            bins[k][0] |= (held + 1) << source  # 0, 1, 11, 111: one more bit for each piece
        bins[k][1] |= own
        chosen[i], offsets[i] = k, capacity - left
        if left > sizes[i]:
            insort(room, (left - sizes[i], k))
    return chosen, offsets


def pack(pieces: DataFrame, capacity: int, per_source: int = 3, group: int = 4096) -> DataFrame:
    """``pieces`` (with ``size``, ``source`` and ``cluster``) plus ``bin`` and ``offset``.

    Pieces are dealt evenly over groups of about ``group``, and each group fills bins of its own, so the
    work spreads over the cluster and a common source or cluster is spread as well. No piece may be
    larger than ``capacity``."""
    groups = max(1, -(-pieces.count() // group))
    schema = pieces.schema.simpleString()[len("struct<"):-1] + ",bin:bigint,offset:int"

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        dealt = int(rows["_group"].iloc[0])
        rows = rows.drop(columns="_group")
        bins, offsets = best_fit(rows["size"].tolist(), rows["source"].tolist(), rows["cluster"].tolist(), capacity, per_source)
        return rows.assign(bin=[(dealt << 24) + b for b in bins], offset=offsets)

    dealt = pieces.withColumn("_group", F.pmod(F.monotonically_increasing_id() + F.shiftrightunsigned(F.monotonically_increasing_id(), 33), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(fill, schema)


def pack_documents(docs: DataFrame, capacity: int = 16_384, texts: bool = False, groups: DataFrame | None = None) -> DataFrame:
    """A place in a bin of ``capacity`` characters for every part of every document.

    Longer documents are cut into pieces; ``start`` and ``length`` say which characters a piece holds. Each piece takes
    one character more, for a separator, so an empty or null text takes one. Equal texts are duplicates of each other, and
    so are documents with one ``component_id`` in ``groups`` (one row for each ``doc_id``, as ``similar_groups`` gives).

    With ``texts``, each place also has the ``text`` of its piece. Packing moves sizes only; the texts join afterwards, by id
    and a hash of the text, as ids may be missing or repeated."""
    most = capacity - 1
    length = F.coalesce(F.length("text"), F.lit(0))
    row = F.xxhash64("doc_id", "text").alias("row")
    sized = docs.select("doc_id", "source", *[row] * texts, F.when(length > 0, F.xxhash64("text")).alias("cluster"), length.alias("n"))
    if groups is not None:
        group = F.when(F.col("component_id").isNotNull(), F.xxhash64(F.lit("group"), "component_id"))
        checkpoint_root(docs.sparkSession)
        # Pieces are dealt by their order, which a join may change when a lost task runs again; saved rows keep theirs.
        sized = (sized.join(groups.select("doc_id", "component_id"), "doc_id", "left")
                 .withColumn("cluster", F.coalesce(group, "cluster")).drop("component_id").checkpoint())
    pieces = (sized.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("n") / most).cast("int") - 1, F.lit(0)))))
              .selectExpr("doc_id", "source", *["row"] * texts, "cluster", "piece", f"piece * {most} AS start", f"least(n - piece * {most}, {most}) AS length")
              .withColumn("size", F.col("length") + 1))
    columns = ["bin", "offset", "doc_id", "piece", "start", "length", "source"]
    places = pack(pieces, capacity)
    if not texts:
        return places.select(columns)
    held = docs.select(row, F.col("doc_id").alias("id"), "text").dropDuplicates(["row", "id"])
    return places.join(held, (places["row"] == held["row"]) & places["doc_id"].eqNullSafe(held["id"])).select(
        *columns, F.substring("text", F.col("start") + 1, F.col("length")).alias("text"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into bins of 16,384 characters, with near copies in different bins."""
    docs = documents(spark, sf_dir, "doc_id", "text", "source")
    return pack_documents(docs, groups=similar_groups(docs))
