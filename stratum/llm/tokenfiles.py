"""Token files: ORC tables of token ids in ascending order of document id.

ORC keeps the ids of each stripe as run-length encoded integers, with a row index and a Bloom filter on
``doc_id``. A reader takes stripes in parallel, and a search for a document skips files and stripes by
their smallest and largest id and by the filter."""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.pieces import INSIDE_RUN, JOINT_CHUNK, byte_letters, split_pieces, tokenizer_text
from stratum.llm.texts import documents, portions
from stratum.session import checkpoint_root


class LibraryEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers, read by the tokenizers library.

    Texts fall apart at their spaces into chunks, and these into the pieces within which alone tokens are merged.
    The library's model reads each distinct piece once. It takes many pieces in one call, with a mark between them:
    the letter of a byte that UTF-8 never uses, so no merge reaches across it. Pieces and their ids are remembered
    until they take more than ``remember`` bytes; then the memory starts anew."""

    MARK = 0xFF

    def __init__(self, definition: str, remember: int = 24 << 20):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model, vocab = self.tokenizer.model, self.tokenizer.get_vocab()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        shown = {byte: letter for letter, byte in byte_letters().items()}
        self.letters, self.mark = np.array([ord(shown[b]) for b in range(256)], "<u2"), shown[self.MARK]
        self.mark_id = vocab.get(self.mark)
        self.together = sum(self.mark in token for token in vocab) == 1 and self.mark_id is not None and not (
            self.model.ignore_merges or self.model.continuing_subword_prefix or self.model.end_of_word_suffix)
        self.calls = re.compile(f".{{1,1000}}[^{self.mark}]*", re.DOTALL)
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.uint32()))

    def __call__(self, texts: list[str]) -> list[bytes]:
        special = {i for i, text in enumerate(texts) if any(map(text.__contains__, self.special))}
        ids = iter(self._read_plain([text for i, text in enumerate(texts) if i not in special]))
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if i in special else next(ids)
                for i, text in enumerate(texts)]

    def _read_plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without special tokens."""
        if not texts:
            return []
        whole = [INSIDE_RUN.search(text) is not None for text in texts]
        split = pc.split_pattern(pa.array(["" if w else t for t, w in zip(texts, whole)], pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        chunks, starts = coded.dictionary, split.offsets.to_numpy()

        # A space begins every piece that begins one of these chunks, so they are taken apart as one text.
        joint = pc.match_substring_regex(chunks, JOINT_CHUNK)
        pieces = split_pieces(" " + _joined(chunks.filter(joint), " ") if pc.any(joint).as_py() else "")
        n_joint, ends = len(pieces), []
        single = [" " + c for c in chunks.filter(pc.invert(joint)).to_pylist()]
        for text in single + [t if w else t.partition(" ")[0] for t, w in zip(texts, whole)]:
            pieces += split_pieces(text)
            ends.append(len(pieces))
        distinct = pa.array(pieces, pa.large_string()).dictionary_encode()
        spaced = pc.starts_with(distinct.dictionary, " ").take(distinct.indices[:n_joint])
        begins = np.concatenate([np.flatnonzero(spaced), [n_joint], ends])
        del pieces  # many small strings, no longer needed while the model reads

        order = np.argsort(~joint.to_numpy(zero_copy_only=False), kind="stable")
        places = np.empty(len(chunks), np.int64)
        places[order] = np.arange(len(chunks))
        places = places[coded.indices.to_numpy()]
        places[starts[:-1]] = len(chunks) + np.arange(len(texts))  # no space stands before a text's first chunk

        of_chunks = _strung(self._ids_of(distinct.dictionary), distinct.indices, begins)
        of_texts = _strung(of_chunks, pa.array(places), starts)
        ids, ends = of_texts.values.to_numpy(), of_texts.offsets.to_numpy()
        return [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]

    def _ids_of(self, pieces: pa.Array) -> pa.LargeListArray:
        """The ids of each of these distinct pieces, from memory where they are known."""
        if self.known.nbytes + self.known_ids.nbytes > self.remember:
            self._forget()
        places = pc.index_in(pieces, self.known)
        new = pieces.filter(places.is_null())
        if len(new):
            places = places.to_numpy(zero_copy_only=False)
            places[np.isnan(places)] = len(self.known) + np.arange(len(new))
            places = pa.array(places.astype(np.int64))
            self.known = pa.concat_arrays([self.known, new])
            self.known_ids = pa.concat_arrays([self.known_ids, self._read_pieces(new)])
        return self.known_ids.take(places)

    def _read_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """The ids of each piece, as the model reads them."""
        joined = _joined(pieces.cast(pa.large_binary()), bytes([self.MARK]))
        shown = self.letters[np.frombuffer(joined, np.uint8)].tobytes().decode("utf-16-le")
        if not self.together:
            return pa.array([[t.id for t in self.model.tokenize(p)] for p in shown.split(self.mark)], pa.large_list(pa.uint32()))
        read = (array("I", [t.id for t in self.model.tokenize(part)]).tobytes() for part in self.calls.findall(shown))
        ids = np.frombuffer(b"".join(read), "<u4")
        marks = np.flatnonzero(ids == self.mark_id)
        ends = np.concatenate([[0], marks - np.arange(len(marks)), [len(ids) - len(marks)]])
        return pa.LargeListArray.from_arrays(pa.array(ends[:len(pieces) + 1]), pa.array(ids[ids != self.mark_id]))


def _joined(texts: pa.Array, between: str | bytes) -> str | bytes:
    """All ``texts`` as one, with ``between`` between them."""
    one = pa.LargeListArray.from_arrays(pa.array([0, len(texts)], pa.int64()), texts)
    return pc.binary_join(one, pa.scalar(between, texts.type))[0].as_py()


def _strung(lists: pa.LargeListArray, places: pa.Array, starts) -> pa.LargeListArray:
    """The lists at ``places``, strung together from each of ``starts`` to the next."""
    taken = lists.take(places)
    return pa.LargeListArray.from_arrays(taken.offsets.take(pa.array(starts, pa.int64())), taken.values)


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> LibraryEncoder:
    """The encoder of a definition, made once in each Python worker."""
    return LibraryEncoder(definition)


def write_tokens(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None) -> None:
    """Write the token ids of each text, ``end_id`` after them, as ORC files at ``path``.

    Rows are dealt by ranges of ``doc_id`` and sorted, so files and the rows in them ascend. ``file`` is the
    number of a row's file and ``first`` the number of ids before it there. A null text counts as
    empty; rows without an id come first, and rows that share one follow each other by their text."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def run(batches):
        encoder, before = library_encoder(definition.value), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in portions(batches, size=4 << 20):
            encoded = [ids + end for ids in encoder([t or "" for t in batch.column("text").to_pylist()])]
            ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), pa.array(before + ends[:-1], pa.int64()), ids],
                ["doc_id", "file", "first", "ids"])
            before += int(ends[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("file", F.spark_partition_id()).mapInArrow(run, "doc_id long, file int, first long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.create.index", "true").option("orc.compress", "SNAPPY").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids at ``path``, and the number of ids in all documents before it (``start``)."""
    rows = spark.read.schema("doc_id long, file int, first long, ids array<int>").orc(path)
    totals = rows.groupBy("file").agg(F.max(F.col("first") + F.size("ids")).alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(offsets), "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "ids")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, from token files written for this run."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(documents(spark, sf_dir, "doc_id", "text"), path)

    def checksums(batches):
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum([0, *ids.value_lengths().to_pylist()])
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_tokens(spark, path).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
