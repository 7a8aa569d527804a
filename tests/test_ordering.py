"""Distributed ordering operators against single-machine computations, with a hot key spread over
many partitions."""

import random

import pytest
from pyspark.sql import functions as F

from stratum.operators.ordering import segmented_scan, with_dense_index, with_ordinal, with_prior_max


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 1 holds most rows, so it spans many range partitions.
    rnd = random.Random(7)
    rows = [(i, 1 if rnd.random() < 0.6 else rnd.randint(2, 40), rnd.randint(1, 1000), rnd.randint(0, 50))
            for i in range(5000)]
    return rows, spark.createDataFrame(rows, "id bigint, k bigint, t bigint, v bigint").repartition(16)


def test_segmented_scan(spark, skewed):
    rows, df = skewed
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r.id: r for r in segmented_scan(df, "k", [F.col("t"), F.col("id")], "v", "s", total=True).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by.setdefault(r[1], []).append(r)
    for seq in by.values():
        run = 0
        for i, r in enumerate(seq):
            run += r[3]
            g = got[r[0]]
            assert (g.s_sum, g.s_total) == (run, sum(x[3] for x in seq))
            assert g.s_prev == (seq[i - 1][3] if i else None)
            assert g.s_next == (seq[i + 1][3] if i + 1 < len(seq) else None)
            assert g.s_first == seq[0][3]


def test_segmented_scan_struct_neighbours(spark, skewed):
    rows, df = skewed
    pts = df.withColumn("p", F.struct(F.col("v").alias("a"), F.col("id").alias("b")))
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r.id: r for r in segmented_scan(pts, "k", [F.col("t"), F.col("id")], "p", "s", running_sum=False).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "s_sum" not in next(iter(got.values())).asDict()
    by = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by.setdefault(r[1], []).append(r)
    for seq in by.values():
        for i, r in enumerate(seq):
            g = got[r[0]]
            assert (tuple(g.s_prev) if g.s_prev else None) == ((seq[i - 1][3], seq[i - 1][0]) if i else None)
            assert (tuple(g.s_next) if g.s_next else None) == (
                (seq[i + 1][3], seq[i + 1][0]) if i + 1 < len(seq) else None)


def test_segmented_scan_keeps_odd_keys_and_values_apart(spark):
    """Made-up rows with null keys, null values and repeated rows, over more partitions than keys."""
    rows = [(None, 1, 5), (None, 2, None)] * 3 + [(1, i // 2, i % 7 or None) for i in range(60)] + [(2, 1, None), (3, 1, 4)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint").repartition(4)
    got = segmented_scan(df, "k", [F.col("t"), F.col("v")], "v", "s", total=True).collect()
    assert sorted(map(str, [(r.k, r.t, r.v) for r in got])) == sorted(map(str, rows))
    seq = sorted((r for r in rows if r[0] == 1), key=lambda r: (r[1], r[2] is not None, r[2]))
    run, want = 0, []
    for r in seq:
        run += r[2] or 0
        want.append(run or None)
    assert sorted(r.s_sum or 0 for r in got if r.k == 1) == [w or 0 for w in want]
    assert {(r.k, r.s_total) for r in got if r.k} == {(1, run), (2, None), (3, 4)}
    assert [(r.s_sum, r.s_prev, r.s_next, r.s_first) for r in got if r.k in (2, 3)] in ([(None,) * 4, (4, None, None, 4)], [(4, None, None, 4), (None,) * 4])


def test_segmented_scan_sorts_rows_once_before_its_result_is_read(spark, skewed, monkeypatch):
    """What is collected has one row per partition and comes without another window over the rows."""
    rows, df = skewed
    plans, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: (plans.append(self._jdf.queryExecution().optimizedPlan().toString()), collect(self))[1])
    segmented_scan(df, "k", [F.col("t"), F.col("id")], "v", "s")
    assert len(plans) == 1 and "Window" not in plans[0]


def test_with_ordinal_dense(spark, skewed):
    rows, df = skewed
    got = [r.id for r in with_ordinal(df, [F.col("t"), F.col("id")], "n").orderBy("n").collect()]
    assert got == [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))]


def test_dense_index_numbers_every_row_once(spark, skewed):
    rows, df = skewed
    got = with_dense_index(df.filter(F.col("id") % 7 != 3), "n").select("id", "n").collect()
    want = [r[0] for r in rows if r[0] % 7 != 3]
    assert sorted(r.id for r in got) == want
    assert sorted(r.n for r in got) == list(range(1, len(want) + 1))


def test_dense_index_does_not_save_saved_rows_again(spark, skewed, monkeypatch):
    rows, df = skewed
    saved = df.checkpoint().filter(F.col("id") % 7 != 3)
    monkeypatch.setattr(type(saved), "checkpoint", None)
    got = with_dense_index(saved, "n", saved=True).select("id", "n").collect()
    want = [r[0] for r in rows if r[0] % 7 != 3]
    assert sorted(r.id for r in got) == want
    assert sorted(r.n for r in got) == list(range(1, len(want) + 1))


def test_prior_max(spark, skewed):
    rows, df = skewed
    got = {r.id: r.pm for r in with_prior_max(df, "id", "t", "pm").collect()}
    best = None
    for r in sorted(rows):
        assert got[r[0]] == best
        best = r[2] if best is None else max(best, r[2])
