"""Shared pieces of the text operators: the documents table and whole columns of words as numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

_MIX = np.uint64(0x9E3779B97F4A7C15)


def documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """The named columns of the ``documents`` table of a folder."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select(*columns)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers (xor-shift and multiply, twice)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Every text's words, which are runs of anything but ASCII white space.

    Returns the distinct words, the place there of each word in order and, per text, where its words start
    (one more entry closes the last text). A null text has no words. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        # ascii_lower misreads an array that begins inside its buffers, as slices do; a copy does not.
        texts = pc.ascii_lower(texts.take(pa.array(np.arange(len(texts)))))
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    real = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    coded = flat.dictionary_encode()
    ends = split.offsets.to_numpy()
    starts = np.concatenate([[0], np.cumsum(real)])[ends - ends[0]]
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)[real], starts


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Every text's words as 64-bit hashes, and where each text's words start (see ``split_words``)."""
    import pandas as pd

    distinct, places, starts = split_words(texts, lower)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return hashes.astype(np.uint64)[places], starts


def shingle_hashes(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Every text's set of distinct shingles of ``words`` lower-cased words, as sorted hashes.

    A shorter text has one shingle, its whole sequence; a text without words has none."""
    tokens, starts = word_hashes(texts, lower=True)
    rolled = np.zeros(max(len(tokens) - words + 1, 0), np.uint64)
    for i in range(words):
        rolled = mix(rolled + tokens[i:i + len(rolled)] + _MIX)
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for token in tokens[a:b]:
                whole = mix(whole + token + _MIX)
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def portions(batches, column: str = "text", size: int = 2 << 20):
    """The same rows in record batches whose ``column`` holds about ``size`` bytes at most (or one row).

    Hashes and counts of a portion take several times its own memory, in each of an executor's tasks."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, np.cumsum(lengths)
        while start < batch.num_rows:
            before = held[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(held, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
