"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are densities of insults (also written as ``1d10t`` or ``id*iot``), insults near the second
person, capitals, punctuation and disguised words. Insults come from a short list and from a lexicon of word
beginnings that is learned from labelled rows. Nothing about a document but its text is used."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.texts import documents, portions, split_words
from stratum.session import checkpoint_root

#: Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    arsehole ass asshole bastard bitch clown coward creep cretin crap damn degenerate dickhead dirtbag disgrace disgusting
    dumb dumbass dummy failure filth filthy fool freak fuck fucker fucking garbage gross hate hideous idiot idiotic idiots
    imbecile jerk lame liar loser losers lowlife lunatic maggot moron moronic morons nasty nobody parasite pathetic pig
    repulsive retard revolting rubbish scum scumbag shit shithead shut sick sicko slut snake stupid suck sucks thug trash
    troll twat twit ugly useless vermin wanker weirdo whore worm worthless wretch
    abschaum arsch arschloch dreck dreckig dumm dummkopf ekelhaft hure idioten mistkerl scheiße schlampe trottel versager wertlos widerlich
    abruti connard connasse débile dégueulasse imbécile merde minable ordure pute salaud salope stupide
    asqueroso basura cabrón estúpido estúpida gilipollas idiota imbécil inútil mierda patético pendejo puta
""".split())
SECOND_PERSON = frozenset("""
    you your yours yourself you're youre u ur du dich dir dein deine deiner ihr euch tu te toi ton ta tes vous votre vos
    tú ti tuyo tus usted ustedes vosotros
""".split())

FEATURES = ["insults", "insult_density", "distinct_insults", "insults_near_you", "you_density", "disguised_insults",
            "disguised_density", "capital_share", "mark_share", "punctuation_share", "length", "learned", "learned_density"]
_PLAIN = str.maketrans("0134578@$!|", "oieastbasil")
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][\d@$!|*#]+[^\W\d_]")
_AROUND = ".,;:!?\"'()[]#$%&*|"
_CAPITALS = bytes(range(65, 91))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"


def beginnings(word: str) -> list[str]:
    """The first four to eight letters of a word."""
    return [word[:n] for n in range(4, min(len(word), 8) + 1)]


class Lexicon:
    """Tells what words are; ``learned`` are beginnings of words found in toxic text."""

    def __init__(self, learned: frozenset[str] = frozenset(), remember: int = 100_000):
        self.learned, self.remember = learned, remember
        self.known: dict[str, int] = {}

    def marks(self, words: list[str]) -> list[int]:
        """Bits for each word: 1 an insult, 2 the second person, 4 an insult in disguise, 8 a disguised word, 16 a
        learned beginning."""
        if len(self.known) > self.remember:
            self.known.clear()
        known = self.known
        for word in words:
            if word not in known:
                known[word] = self._marks(word)
        return [known[word] for word in words]

    def _marks(self, word: str) -> int:
        word = word.lower().strip(_AROUND)
        learned = 16 * (not self.learned.isdisjoint(beginnings(word)))
        if word.isalpha():
            return (word in INSULTS) | 2 * (word in SECOND_PERSON) | learned
        plain = _NOT_LETTERS.sub("", word.translate(_PLAIN))
        hidden = plain in INSULTS or _NOT_LETTERS.sub("", word) in INSULTS
        return hidden | 2 * (word in SECOND_PERSON) | 4 * hidden | 8 * bool(_DISGUISED.search(word)) | learned


def features(texts: pa.Array, lexicon: Lexicon, near: int = 5) -> np.ndarray:
    """One row of ``FEATURES`` for each text. A null or empty text has zeros."""
    distinct, places, starts = split_words(texts)
    marks = np.array(lexicon.marks(distinct.to_pylist()), np.uint8)[places] if len(places) else np.zeros(0, np.uint8)
    n = np.diff(starts)
    words = np.maximum(n, 1)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[starts])

    insult, you = marks & 1 > 0, np.concatenate([[0], np.cumsum(marks & 2 > 0)])
    at = np.flatnonzero(insult)
    text = np.searchsorted(starts, at, "right") - 1
    close = you[np.minimum(at + near + 1, starts[text + 1])] > you[np.maximum(at - near, starts[text])]
    kinds = np.unique(np.stack([text, places[at]]), axis=1)[0] if len(at) else text
    data = [(t or "").encode() for t in texts.to_pylist()]
    size = np.array([max(len(d), 1) for d in data])

    def share(chars: bytes) -> np.ndarray:
        return np.array([len(d) - len(d.translate(None, chars)) for d in data]) / size

    insults = per_text(insult)
    return np.stack([insults, insults / words, np.bincount(kinds, minlength=len(n)), np.bincount(text[close], minlength=len(n)),
                     per_text(marks & 2 > 0) / words, per_text(marks & 4 > 0), per_text(marks & 8 > 0) / words,
                     share(_CAPITALS), share(b"!?"), share(_PUNCTUATION), np.log1p(n),
                     per_text(marks & 16 > 0), per_text(marks & 16 > 0) / words], axis=1).astype(float)


def learn_beginnings(rows: DataFrame, most: int = 5_000, precision: float = 0.8) -> frozenset[str]:
    """Beginnings of words that toxic texts share and others lack, at most ``most``, from labelled ``rows``.

    One counts if it occurs in 2 % of the toxic texts (4 at least) and ``precision`` of the texts with it are toxic."""

    def count(label: int, among: frozenset[str] | None = None) -> DataFrame:
        def run(batches):
            seen: Counter = Counter()
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    found = {b for w in set((text or "").lower().split()) for b in beginnings(w.strip(_AROUND))}
                    seen.update(found if among is None else found & among)
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["b", "n"])

        return rows.where(F.col("label") == label).select("text").mapInArrow(run, "b string, n long").groupBy("b").agg(F.sum("n").alias("n"))

    least = max(4, rows.where("label = 1").count() // 50)
    toxic = {r["b"]: r["n"] for r in count(1).where(F.col("n") >= least).orderBy(F.desc("n"), "b").limit(most).collect()}
    clean = {r["b"]: r["n"] for r in count(0, frozenset(toxic)).collect()}
    return frozenset(b for b, n in toxic.items() if n >= precision * (n + clean.get(b, 0)))


def with_features(docs: DataFrame, learned: frozenset[str]) -> DataFrame:
    """``docs`` with a vector column ``features``; ``text`` and all other columns stay."""
    schema = docs.schema.simpleString()[len("struct<"):-1]

    def run(batches):
        lexicon = Lexicon(learned)
        for batch in portions(batches):
            found = features(batch.column("text"), lexicon)
            rows = pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(FEATURES), dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], [*batch.schema.names, "features"])

    out = docs.mapInArrow(run, f"{schema},features:array<double>")
    return out.withColumn("features", array_to_vector("features"))


class ToxicityModel:
    """A lexicon, trees over the features it gives, and the calibration that makes their score a probability."""

    def __init__(self, learned: frozenset[str] = frozenset(), trees=None, calibration=None):
        self.learned, self.trees, self.calibration = learned, trees, calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` plus ``score``, from 0 to 1, in place of a column of that name.

        Without trees, as labels lacked a class, the insults of the fixed list decide: the score passes 0.5 where they are
        two or more and at least one word in fifty."""
        # The trees add columns of their own, so those of ``docs`` take other names meanwhile.
        kept = {c: "text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns) if c != "score"}
        rows = with_features(docs.select(*[F.col(c).alias(name) for c, name in kept.items()]), self.learned)
        if self.trees is None:
            insults, density = (vector_to_array("features")[FEATURES.index(c)] for c in ("insults", "insult_density"))
            scored = rows.withColumn("score", F.when(insults >= 2, density / (density + 0.02)).otherwise(F.lit(0.0)))
        else:
            scored = self.calibration.transform(self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1]))
        return scored.select(*[F.col(name).alias(c) for c, name in kept.items()], "score")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents (chosen by a hash of their id).

    A quarter of them, not seen by the lexicon and the trees, sets the calibration. Documents whose ``crc32`` of the
    id is divisible by 5 are never used, so that they can measure the result."""
    checkpoint_root(docs.sparkSession)
    chosen = (labels.where("toxic IS NOT NULL AND crc32(CAST(doc_id AS STRING)) % 5 <> 0").groupBy("doc_id")
              .agg(F.max("toxic").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Every fourth of each class, so both parts hold both classes even where one is rare.
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    places = chosen.select("doc_id", (turn % 4 == 2).alias("late"))
    rows = rows.join(F.broadcast(places), "doc_id").checkpoint()
    late = F.col("late")
    if rows.select("label", late).distinct().count() < 4:
        return ToxicityModel()
    learned = learn_beginnings(rows.where(~late))
    known = with_features(rows, learned).drop("text").checkpoint().coalesce(4)  # a few numbers for each of ``sample`` rows
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(known.where(~late))
    scored = trees.transform(known.where(late)).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(learned, trees, IsotonicRegression(featuresCol="raw", predictionCol="score").fit(scored))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those that the model could not have learned from."""
    docs = documents(spark, sf_dir, "doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return model.score(docs).select(
        "doc_id", F.expr("coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored below 0.5, with their columns as they were."""
    # Under names of their own, as a column of ``docs`` may be called like the new one.
    names = {c: "text" if c == "text" else f"kept_{i}" for i, c in enumerate(docs.columns)}
    scored = fit_toxicity(docs, labels).score(docs.select(*[F.col(c).alias(name) for c, name in names.items()]))
    return scored.where("score < 0.5").select(*[F.col(name).alias(c) for c, name in names.items()])
