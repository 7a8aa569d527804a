"""Language-model scoring by cross-entropy difference.

Two bigram models are counted alike over one vocabulary: the target from documents labelled good, the background
from all documents. A document's score is its loss per word under the target minus that under the background:
the lower, the more the text is like the target and unlike the rest.

Every word and every pair of words has counts of its own, under a 64-bit hash. The occurrences of a word are brought
together in one of many buckets, whose number follows the size of the corpus; there they are counted, and their losses
go back to the texts they came from. Words and pairs so common that they would crowd a bucket are counted first and
broadcast: pairs that end in a common word are spread by the pair, and common pairs do not travel at all."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import documents, mix, portions, word_hashes

_COUNTS = "key long, b long, t long"
_LOSSES = "portion long, places binary, losses binary, ids array<bigint>, n_words array<bigint>"
_OCCURRENCES = f"bucket int, {_LOSSES}, words binary, word_runs binary, pairs binary, pair_runs binary, own_words binary, own_pairs binary"


class Occurrences(NamedTuple):
    """One entry for each word of some texts, in any order."""

    words: np.ndarray  # hash of the word
    pairs: np.ndarray  # hash of the word and the one before it, or of the word alone at the start of a text
    own_words: np.ndarray  # how often the word occurs in its text
    own_pairs: np.ndarray  # how often the pair does
    places: np.ndarray  # four times the number of the text, plus 2 if the text goes on, plus 1 if it is of the target

    def take(self, chosen) -> Occurrences:
        return Occurrences(*(x[chosen] for x in self))


class Known(NamedTuple):
    """Counts of common keys, in order of the keys: in all texts, and in those of the target."""

    keys: np.ndarray
    counts: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key stands, and whether it is there at all."""
        if not len(self.keys):
            return np.zeros(len(keys), int), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


def known(rows) -> Known:
    rows = rows.assign(key=rows["key"].to_numpy(np.int64).view(np.uint64)).sort_values("key")
    return Known(rows["key"].to_numpy(), rows[["b", "t"]].to_numpy(np.int64).T)


def of_target(batch: pa.RecordBatch, ids: Broadcast | None) -> np.ndarray:
    """Whether each text is of the target: by the column ``target``, or because its ``doc_id`` is in the sorted ``ids``."""
    if ids is None:
        return batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
    keys = batch.column("doc_id")
    found = Known(ids.value, ids.value).find(pc.fill_null(keys, 0).to_numpy())[1]
    return found & keys.is_valid().to_numpy(zero_copy_only=False)


def words_and_pairs(batch: pa.RecordBatch, ids: Broadcast | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and pairs of a batch, whether their text is of the target, and where each text starts."""
    words, starts = word_hashes(batch.column("text"), lower=True)
    before = np.concatenate([np.zeros(1, np.uint64), words])[:len(words)]
    before[starts[:-1][np.diff(starts) > 0]] = 0
    target = np.repeat(of_target(batch, ids), np.diff(starts))
    return words, mix(mix(before) + words), target, starts


def tally(keys: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the place there of each key, and their counts in all texts and in those of the target."""
    distinct, places, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return distinct, places, np.stack([counts, np.bincount(places[target], minlength=len(distinct))])


def count_common(docs: DataFrame, common: int, ids: Broadcast | None) -> tuple[Known, Known, np.ndarray, int]:
    """Words and pairs that occur ``common`` times or more; the number of all words, in all texts and in those of the
    target; and the number of distinct words.

    A pair is found if it is frequent in some portions of the texts; then it is counted in all of them. One that is
    spread too thinly for that stays with the rest, which costs some balance but changes no count."""

    def first(batches):
        for batch in portions(batches):
            words, pairs, target, _ = words_and_pairs(batch, ids)
            for keys, least, pair in ((words, 1, False), (pairs, max(common >> 10, 1), True)):
                distinct, _, counts = tally(keys, target)
                often = counts[0] >= least
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(often.sum(), pair)), pa.array(distinct[often].view(np.int64)), *map(pa.array, counts[:, often])],
                    ["pair", "key", "b", "t"])

    seen = Observation()
    word = ~F.col("pair")
    found = (docs.mapInArrow(first, f"pair boolean, {_COUNTS}")
             .groupBy("pair", "key").agg(F.sum("b").alias("b"), F.sum("t").alias("t"))
             .observe(seen, F.count_if(word).alias("n"), *(F.sum(F.when(word, F.col(c))).alias(c) for c in "bt"))
             .where(F.col("b") >= common).toPandas())
    pairs = np.sort(found.loc[found["pair"], "key"].to_numpy(np.int64).view(np.uint64))

    def again(batches):
        sums = np.zeros((2, len(pairs)), np.int64)
        for batch in portions(batches):
            _, keys, target, _ = words_and_pairs(batch, ids)
            at, there = Known(pairs, sums).find(keys)
            sums += np.stack([np.bincount(at[x], minlength=len(pairs)) for x in (there, there & target)])
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), *map(pa.array, sums)], ["key", "b", "t"])

    exact = found.loc[found["pair"]]
    if len(pairs):
        exact = docs.mapInArrow(again, _COUNTS).groupBy("key").agg(
            F.sum("b").alias("b"), F.sum("t").alias("t")).toPandas()
    totals = seen.get
    return known(found.loc[~found["pair"]]), known(exact), np.array([totals["b"] or 0, totals["t"] or 0]), totals["n"]


def losses(seen: Occurrences, words: np.ndarray, pairs: np.ndarray, totals: np.ndarray, distinct: int, weight: float = 8.0) -> np.ndarray:
    """What each occurrence adds to its text's negative log probability under the target and under the background.

    A word's probability is its pair's count, smoothed by its own, over the count of the word before it. That last
    part is added where the word before stands. What a text itself gave to the counts is taken off, so that no text
    predicts itself."""
    start, goes_on, of_target = seen.pairs == mix(seen.words), seen.places & 2 > 0, seen.places & 1
    out = []
    for model, counted in ((1, of_target), (0, 1)):
        single, double = words[model] - seen.own_words * counted, pairs[model] - seen.own_pairs * counted
        alone = (single + 0.5) / (totals[model] + 0.5 * distinct)
        out.append(np.where(goes_on, np.log(single + weight), 0) - np.log(np.where(start, alone, double + weight * alone)))
    return np.stack(out)


def packed(x: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return x.astype(np.min_scalar_type(x.max(initial=0))).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64)


def runs(hashes: np.ndarray) -> tuple[bytes, bytes]:
    """Each run of equal hashes as one hash, and the lengths of the runs."""
    cuts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[cuts].tobytes(), packed(np.diff(np.append(cuts, len(hashes))))


def repeated(hashes: bytes, lengths: bytes) -> np.ndarray:
    """The hashes that ``runs`` was given."""
    return np.repeat(np.frombuffer(hashes, np.uint64), unpacked(lengths, len(hashes) // 8))


def cross_entropy_difference(docs: DataFrame, common: int = 20_000, bucket: int = 1 << 20, ids: Broadcast | None = None) -> DataFrame:
    """Losses per word of each row of ``docs`` (``doc_id``, ``text``, boolean ``target``) and their difference.

    A text without words has null losses. Words and pairs that occur ``common`` times are broadcast; the others are
    counted in buckets of about ``bucket`` words. With ``ids``, a sorted array, the target is the documents whose
    ``doc_id`` is there, and the column ``target`` is not needed."""
    docs = docs.select("doc_id", "text", *(["target"] if ids is None else []))
    *frequent, totals, distinct = count_common(docs, common, ids)
    buckets = int(totals[0]) // bucket + 1
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def deal(batches):
        common_words, common_pairs = shared.value
        for number, batch in enumerate(portions(batches, size=8 << 20)):  # fewer and larger rows for the buckets
            portion = (TaskContext.get().partitionId() << 32) + number
            words, pairs, target, starts = words_and_pairs(batch, ids)
            n = np.diff(starts)
            text = np.repeat(np.arange(len(n)), n)
            own = []
            for keys in (words, pairs):
                _, at, counts = np.unique(mix(keys + mix(text.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
                own.append(counts.astype(np.int32)[at])
            goes_on = np.ones(len(words), bool)
            goes_on[starts[1:][n > 0] - 1] = False
            seen = Occurrences(words, pairs, *own, text * 4 + goes_on * 2 + target)
            at, there = common_pairs.find(pairs)
            here = seen.take(there)
            loss = losses(here, common_words.counts[:, common_words.find(here.words)[0]], common_pairs.counts[:, at[there]], totals, distinct)
            sums = np.stack([np.bincount(text[there], x, len(n)) for x in loss])
            rows = [{"bucket": number % buckets, "portion": portion, "places": packed(np.arange(len(n))), "losses": sums.astype("f4").tobytes(),
                     "ids": batch.column("doc_id").to_pylist(), "n_words": n.tolist()}]
            rest = np.flatnonzero(~there)
            words, pairs = words[rest], pairs[rest]
            key = np.where(common_words.find(words)[1], pairs, mix(words))
            goes_to = (key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.lexsort((pairs, words, goes_to))  # equal words and pairs travel once, with their number
            away, goes_to = seen.take(rest[order]), goes_to[order]
            del seen, here, words, pairs, key, rest, order, at, there, own, text, goes_on, target  # before the rows are made
            cuts = np.flatnonzero(np.diff(goes_to, prepend=np.uint64(buckets)))
            for a, b in zip(cuts, [*cuts[1:], len(goes_to)]):
                part = away.take(slice(a, b))
                hashes = dict(zip(("words", "word_runs", "pairs", "pair_runs"), runs(part.words) + runs(part.pairs)))
                rows.append({"bucket": int(goes_to[a]), "portion": portion, **hashes, "own_words": packed(part.own_words),
                             "own_pairs": packed(part.own_pairs), "places": packed(part.places)})
            yield pa.RecordBatch.from_pylist(rows, dealt)

    def count(table: pa.Table) -> pa.Table:
        common_words, _ = shared.value
        rows = table.to_pylist()
        out = [{k: r[k] for k in lost.names} for r in rows if r["words"] is None]
        rows = [r for r in rows if r["words"] is not None]
        if rows:
            words = [repeated(r["words"], r["word_runs"]) for r in rows]
            sizes = list(map(len, words))
            seen = Occurrences(np.concatenate(words), np.concatenate([repeated(r["pairs"], r["pair_runs"]) for r in rows]),
                               *(np.concatenate([unpacked(r[k], n) for r, n in zip(rows, sizes)]) for k in ("own_words", "own_pairs", "places")))
            target = seen.places & 1 > 0
            keys, at, single = tally(seen.words, target)
            place, there = common_words.find(keys)
            single[:, there] = common_words.counts[:, place[there]]
            _, pair, double = tally(seen.pairs, target)
            loss = losses(seen, single[:, at], double[:, pair], totals, distinct)
            for r, n, end in zip(rows, sizes, np.cumsum(sizes)):
                texts, of = np.unique(seen.places[end - n:end] >> 2, return_inverse=True)
                sums = np.stack([np.bincount(of, x[end - n:end]) for x in loss])
                out.append({"portion": r["portion"], "places": packed(texts), "losses": sums.astype("f4").tobytes()})
        return pa.Table.from_pylist(out, lost)

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["ids"] is not None)
        n = np.array(head["n_words"], np.int64)
        sums = np.zeros((2, len(n)))
        for r in rows:
            part = np.frombuffer(r["losses"], "f4").reshape(2, -1)
            sums[:, unpacked(r["places"], part.shape[1])] += part
        means = sums / np.maximum(n, 1)
        columns = [pa.array(x, mask=n == 0) for x in (*means, means[0] - means[1])]
        return pa.table([pa.array(head["ids"], pa.int64()), pa.array(n), *columns],
                        ["doc_id", "n_words", "target_loss", "background_loss", "difference"])

    binary, longs = pa.binary(), pa.list_(pa.int64())
    lost = pa.schema({"portion": pa.int64(), "places": binary, "losses": binary, "ids": longs, "n_words": longs})
    dealt = pa.schema([pa.field("bucket", pa.int32()), *lost, *(pa.field(k, binary) for k in ("words", "word_runs", "pairs", "pair_runs", "own_words", "own_pairs"))])
    return (docs.mapInArrow(deal, _OCCURRENCES)
            .groupBy("bucket").applyInArrow(count, _LOSSES)
            .groupBy("portion").applyInArrow(
                gather, "doc_id long, n_words long, target_loss double, background_loss double, difference double"))


def score_documents(spark: SparkSession, sf_dir: str, most: int = 20_000_000) -> DataFrame:
    """Scores of all documents. The target is every document labelled good and not toxic; the background is every
    document.

    Up to ``most`` ids of the target, at 8 bytes each, go to the texts; only beyond that do the texts move to be joined."""
    good = (spark.read.parquet(f"{sf_dir}/labels.parquet").where("doc_id IS NOT NULL").groupBy("doc_id")
            .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where("quality = 1 AND toxic = 0").select("doc_id"))
    docs = documents(spark, sf_dir, "doc_id", "text")
    if good.count() > most:
        joined = docs.join(good.withColumn("target", F.lit(True)), "doc_id", "left")
        return cross_entropy_difference(joined.withColumn("target", F.coalesce("target", F.lit(False))))
    ids = np.sort(good.toPandas()["doc_id"].to_numpy(np.int64))
    return cross_entropy_difference(docs, ids=spark.sparkContext.broadcast(ids))
