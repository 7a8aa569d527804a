"""Alignment of two tokenizers: which tokens of the one end where tokens of the other end.

Texts are first encoded in full by a byte-level BPE (A) and a sentencepiece model (B). Anchors then cut them into
windows: places where, in both, a token that starts with a space follows a token that ends at the same byte. Such
windows repeat like words do, so each pair of id sequences is aligned once and remembered."""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.pieces import PIECES, byte_letters, settled, tokenizer_text
from stratum.llm.texts import documents, portions
from stratum.session import checkpoint_root

ALIGNED = "doc_id long, n_a long, n_b long, groups string, links array<long>"
_BYTE = re.compile("<0x([0-9A-F]{2})>")


def byte_level_encoder(definition: str) -> Callable[[str], list[int]]:
    """Ids of a text whose special tokens are plain text, by a byte-level definition of the tokenizers library.

    Where merges make ids in rising order, ids serve as the ranks that the faster tiktoken takes."""
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer, letters = Tokenizer.from_str(definition), byte_letters()
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = json.loads(definition)["model"]
    made = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if letters.keys() >= set(token)}
    fast = Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}) if made == sorted(made) else None

    def encode(text: str) -> list[int]:
        if fast and settled(text):
            return fast.encode_ordinary(text)
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


class Aligner:
    """Groups and links of texts under one pair of tokenizer definitions."""

    def __init__(self, byte_bpe: str, piece_bpe: bytes):
        from sentencepiece import SentencePieceProcessor

        letters, vocabulary = byte_letters(), json.loads(byte_bpe)["model"]["vocab"]
        self.encode_a, self.b = byte_level_encoder(byte_bpe), SentencePieceProcessor(model_proto=piece_bpe)
        a = {i: bytes(letters.get(c, 0) for c in token) for token, i in vocabulary.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.bytes = [a.get(i, b"") for i in range(max(a) + 1)], b
        self.lengths = [[len(t) for t in tokens] for tokens in self.bytes]
        self.sizes = [np.array(lengths) for lengths in self.lengths]
        self.marked = [np.array([t[:1] == b" " for t in tokens]) for tokens in self.bytes]
        self.names = [str(i) for i in range(max(map(len, self.bytes)))]
        self.windows: dict[tuple[bytes, bytes], tuple[str, bytes]] = {}

    def tokens(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of a space and each text in both vocabularies; two empty strings where their lengths in bytes differ."""
        out = []
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1)):
            pair = array("I", self.encode_a(" " + text) if text else []), array("I", ids)
            n_a, n_b = (size[np.frombuffer(i, "I")].sum() for size, i in zip(self.sizes, pair))
            out.append(tuple(i.tobytes() for i in pair) if n_a == n_b else (b"", b""))
        return out

    def _align(self, a: bytes, b: bytes) -> tuple[str, bytes]:
        """Groups of one window as text, and its links; no links if the two sides don't spell the same bytes."""
        ids_a, ids_b = memoryview(a).cast("I").tolist(), memoryview(b).cast("I").tolist()
        (bytes_a, bytes_b), (size_a, size_b), names = self.bytes, self.lengths, self.names
        if b"".join([bytes_a[i] for i in ids_a]) != b"".join([bytes_b[i] for i in ids_b]):
            return "", b""
        groups, links, side_a, side_b, behind, rest = [], [], [], [], 0, iter(ids_b)
        for id_a in ids_a:
            side_a.append(names[id_a])
            behind += size_a[id_a]  # bytes that B still has to spell
            while behind > 0:
                id_b = next(rest)
                side_b.append(names[id_b])
                behind -= size_b[id_b]
            if not behind:
                groups.append(",".join(side_a) + "|" + ",".join(side_b))
                links.append(id_a << 32 | id_b)
                side_a, side_b = [], []
        return ";".join(groups), array("q", links).tobytes()

    def __call__(self, texts: list[str]) -> list[tuple[int, int, str, bytes]]:
        """Number of A tokens and of B tokens, groups and links of each text."""
        if len(self.windows) > 180_000:
            self.windows.clear()
        encoded = self.tokens(texts)
        a, b = (b"".join(side) for side in zip(*encoded))
        starts = []
        for side, size, marked in zip((a, b), self.sizes, self.marked):
            ids = np.frombuffer(side, "I")
            places = np.flatnonzero(marked[ids])
            starts.append(((np.cumsum(size[ids]) - size[ids])[places], places, len(side)))
        _, *shared = np.intersect1d(starts[0][0], starts[1][0], assume_unique=True, return_indices=True)
        cuts = [[*(4 * places[at]).tolist(), end] for (_, places, end), at in zip(starts, shared)]
        known, found = self.windows, []
        for a0, a1, b0, b1 in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:]):
            window = a[a0:a1], b[b0:b1]
            if (aligned := known.get(window)) is None:
                aligned = self._align(*window)
                if a1 - a0 + b1 - b0 < 400:
                    known[window] = aligned
            found.append(aligned)
        # Every text begins with a space in both, so it begins with a window.
        firsts = np.searchsorted(cuts[0][:-1], np.cumsum([0] + [len(x) for x, _ in encoded]))
        out = []
        for (x, y), first, end in zip(encoded, firsts.tolist(), firsts[1:].tolist()):
            groups, links = zip(*found[first:end]) if first < end else ((), ())
            out.append((len(x) // 4, len(y) // 4, ";".join(groups), b"".join(links)) if all(links) else (0, 0, "", b""))
        return out


@lru_cache(maxsize=1)
def aligner(byte_bpe: str, piece_bpe: bytes) -> Aligner:
    """Made once in each Python worker."""
    return Aligner(byte_bpe, piece_bpe)


def align_tokens(docs: DataFrame, byte_bpe: str | None = None, piece_bpe: str | None = None) -> DataFrame:
    """For each row of ``docs`` its ``doc_id``, its numbers of tokens, and how these go together.

    The tokenizers are files, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``. Both
    encode a space and the text; names of special tokens in it are plain text. ``groups`` lists the smallest runs of
    tokens that cover the same bytes (``a1,a2|b1;a3|b2,b3``). ``links`` holds A id * 2^32 + B id for each pair of tokens
    that end together, in order. A text that is null or empty, or that one tokenizer can't give back byte for byte, has no tokens."""
    with open(piece_bpe or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        models = docs.sparkSession.sparkContext.broadcast((tokenizer_text(byte_bpe), f.read()))

    def run(batches):
        align = aligner(*models.value)
        for batch in portions(batches, size=1 << 20):
            n_a, n_b, groups, links = zip(*align([t or "" for t in batch.column("text").to_pylist()]))
            ends = np.cumsum([0] + [len(x) // 8 for x in links])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int64)))],
                ["doc_id", "n_a", "n_b", "groups", "links"])
        align.windows.clear()  # the worker process stays on after its task
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with two figures instead of its ``links``: ``count_sum`` adds up how often each link's pair of ids is
    linked in all rows, and ``n_best`` counts the links whose pair is as frequent as any with the same B id.

    Of two tokens that end together one is the end of the other. There are thus fewer different pairs than bytes in both
    vocabularies, whatever the number of rows, and their counts fit into every task."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toPandas().sort_values("link")
    best = counts["count"] == counts.groupby(counts["link"] & 0xFFFFFFFF)["count"].transform("max")
    table = aligned.sparkSession.sparkContext.broadcast((counts["link"].to_numpy(), counts["count"].to_numpy(), best.to_numpy()))
    kept = [c for c in aligned.columns if c != "links"]

    def run(batches):
        pairs, count, best = table.value
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):
            links = batch.column("links")
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.cumsum([0, *links.value_lengths().to_pylist()])
            sums = [np.concatenate([[0], np.cumsum(v[at])]) for v in (best, count)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(s[ends[1:]] - s[ends[:-1]], pa.int64()) for s in sums],
                                             [*kept, "n_best", "count_sum"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return aligned.mapInArrow(run, f"{fields}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of every document go together under both tokenizers, and how usual its links are."""
    path = f"{checkpoint_root(spark)}/aligned-{uuid.uuid4().hex}"
    (align_tokens(documents(spark, sf_dir, "doc_id", "text"))
     .select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), F.size("links").cast("long").alias("n_links"),
             F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "links")
     .write.option("compression", "zstd").parquet(path))
    return with_link_counts(spark.read.parquet(path))
