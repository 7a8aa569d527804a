"""Quality filtering by a learned decision list over text statistics.

The list is learned from labelled rows by sequential covering: a rule grows one threshold at a time
on part of the rows, loses the conditions that do not hold up on the rest, and the rows it covers are
set aside before the next rule. The result is an ordered Spark conditional expression that anyone can
read. Rules only reject, and only where nearly all rows they cover are labelled bad, so clean text stays."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import documents

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: What rules may test, by name, over the counts of ``text_counts``.
RATIOS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
}
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_marks long, n_capitals long"


def count_text(text: str) -> tuple[int, ...]:
    """The counts of one text, in the order of ``text_counts``."""
    data = text.encode()
    words = data.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        covered = np.zeros(len(words), bool)
        for i, window in enumerate(windows):
            if seen[window] > 1:
                covered[i:i + 3] = True
        repeated = int(covered.sum())
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), text.count("!") + text.count("?"),
            len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")))


def _text_counts(texts: pd.Series) -> pd.DataFrame:
    """Words, characters in words, symbols, repeated lines, words in repeated three-word windows, lines
    with a word, exclamation and question marks, and capitals of each text. A null text has none."""
    return pd.DataFrame([count_text(t or "") for t in texts], columns=[c.split()[0] for c in _COUNTS.split(", ")])


def text_counts(text: str) -> Column:
    """A struct of the counts of a text column."""
    return F.pandas_udf(_text_counts, _COUNTS)(text)


@dataclass(frozen=True)
class Condition:
    """One threshold test on a named ratio."""

    name: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.name] > self.threshold if self.above else rows[self.name] <= self.threshold

    def sql(self) -> str:
        return f"({RATIOS[self.name]}) {'>' if self.above else '<='} {self.threshold!r}D"


def _covered(rule: list[Condition], rows: dict[str, np.ndarray], within: np.ndarray) -> np.ndarray:
    for condition in rule:
        within = within & condition.holds(rows)
    return within


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, within: np.ndarray, cuts: int = 40) -> list[Condition]:
    """Add the condition with the largest information gain until no good row is covered."""
    rule: list[Condition] = []
    while (within & ~bad).any() and len(rule) < 4:
        p0, n0 = (within & bad).sum(), (within & ~bad).sum()
        best, gain = None, 1e-9
        for name in RATIOS:
            for threshold in np.unique(np.quantile(rows[name][within & bad], np.linspace(0, 1, cuts))):
                for above, t in ((True, np.nextafter(threshold, -np.inf)), (False, threshold)):
                    test = Condition(name, above, float(t))
                    hit = within & test.holds(rows)
                    p, n = (hit & bad).sum(), (hit & ~bad).sum()
                    worth = p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))) if p else 0
                    if worth > gain:
                        best, gain = test, worth
        if best is None:
            break
        rule.append(best)
        within = within & best.holds(rows)
    return rule


def _prune(rule: list[Condition], rows: dict[str, np.ndarray], bad: np.ndarray, within: np.ndarray) -> list[Condition]:
    """The beginning of the rule that separates best on rows it was not grown on."""

    def worth(k: int) -> float:
        hit = _covered(rule[:k], rows, within)
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return rule[:max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))]


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, support: int = 5,
                most: int = 12, seed: int = 7) -> list[list[Condition]]:
    """An ordered list of rules that each cover almost only bad rows; empty if the labels show none."""
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), bool)
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    while len(rules) < most and (left & growing & bad).sum() >= support:
        rule = _grow(rows, bad, left & growing)
        if not rule:
            break
        rule = _prune(rule, rows, bad, left & ~growing)
        hit, unseen = _covered(rule, rows, left), _covered(rule, rows, left & ~growing)
        if (hit & bad).sum() < support or (hit & bad).sum() < precision * hit.sum() or (unseen & bad).sum() < precision * unseen.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rules_expression(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that rejects a row of counts, from 1, or null if none does."""
    cases = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN {i}" for i, rule in enumerate(rules, 1))
    return F.expr(f"CASE {cases} END") if rules else F.lit(None).cast("int")


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[list[Condition]]:
    """Learn the list from at most ``sample`` labelled documents (chosen by a hash of their id)."""
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    counted = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
               .select("quality", text_counts("text").alias("c")).select("quality", "c.*")
               .selectExpr("quality", *[f"{sql} AS {name}" for name, sql in RATIOS.items()]).toPandas())
    rows = {name: counted[name].to_numpy(float) for name in RATIOS}
    return learn_rules(rows, counted["quality"].to_numpy() == 0)


BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def judge(counted: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """``counted`` plus whether a text is too short or repetitive, the rule that rejects it, and the verdict."""
    return (counted.withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("rule", rules_expression(rules))
            .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL")))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document. Without labels, only short and repetitive texts fail."""
    docs = documents(spark, sf_dir, "doc_id", "text")
    rules = fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    counted = docs.select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*")
    return judge(counted, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    columns = [F.col(f"d.{c}") for c in docs.columns]
    counted = docs.select(F.struct(*docs.columns).alias("d"), text_counts("text").alias("c")).select("d", "c.*")
    return judge(counted, fit_rules(docs, labels)).where("kept").select(*columns)
