"""Versioned-table queries against DuckDB references, and the laws of the version table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_columns, assert_same_rows, duck_for
from stratum.operators import versions as V
from stratum.plans import history as Hs

CASES = [
    (Hs.build_txn_versions, Hs.BUILD_TXN_VERSIONS_SQL,
     "txn_id bigint, version_no int, quantity int, amount decimal(18,2), payment_status string, "
     "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"),
    (Hs.temporal_as_of, Hs.TEMPORAL_AS_OF_SQL,
     "txn_id bigint, quantity int, unit_price decimal(18,4), discount_pct decimal(5,4), payment_status string, "
     "valid_from timestamp_ntz, valid_to timestamp_ntz"),
    (Hs.temporal_between, Hs.TEMPORAL_BETWEEN_SQL,
     "txn_id bigint, quantity int, payment_status string, valid_from timestamp_ntz, valid_to timestamp_ntz, record_type string"),
    (Hs.temporal_contained_in, Hs.TEMPORAL_CONTAINED_IN_SQL,
     "txn_id bigint, quantity int, payment_status string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
     "duration_seconds bigint"),
    (Hs.asof_amount_at, Hs.ASOF_AMOUNT_AT_SQL,
     "txn_id bigint, current_amount decimal(18,2), amount_at_t decimal(18,2), changed boolean"),
    (Hs.versions_per_key, Hs.VERSIONS_PER_KEY_SQL,
     "txn_id bigint, version_count bigint, first_version timestamp_ntz, last_change timestamp_ntz, days_spanned int"),
    (Hs.version_changes, Hs.VERSION_CHANGES_SQL,
     "txn_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, operation string, changed_columns array<string>, "
     "previous_amount decimal(18,2), amount decimal(18,2), previous_status string, payment_status string"),
    (Hs.history_retention, Hs.HISTORY_RETENTION_SQL,
     "txn_id bigint, quantity int, unit_price decimal(18,4), discount_pct decimal(5,4), payment_status string, "
     "valid_from timestamp_ntz, valid_to timestamp_ntz"),
]


@pytest.mark.parametrize("fn,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, duck, fn, sql, cols):
    df = fn(spark, sf_dir)
    assert_columns(df, cols)
    assert_same_rows(df, duck, sql)


def test_versions_chain_without_overlap(spark, sf_dir):
    rows = Hs.build_txn_versions(spark, sf_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r.txn_id, []).append(r)
    for vs in by.values():
        vs.sort(key=lambda r: r.version_no)
        assert [v.version_no for v in vs] == list(range(1, len(vs) + 1))
        assert sum(v.is_current for v in vs) == 1 and vs[-1].is_current
        for a, b in zip(vs, vs[1:]):
            assert a.valid_to == b.valid_from


def test_asof_join_matches_filter(spark, sf_dir):
    from stratum.plans.common import Tables
    t = Tables(spark, sf_dir)
    vers = V.versions(t.txns, t.txn_history)
    at = dt.datetime(2024, 1, 1)
    probes = t.txns.select("txn_id", F.lit(at).cast("timestamp_ntz").alias("ts"))
    joined = V.asof_join(probes, vers, "txn_id", "ts", ["quantity"])
    want = {r.txn_id: r.quantity for r in vers.filter(V.active_at(F.lit(at).cast("timestamp_ntz"))).collect()}
    got = {r.txn_id: r.quantity for r in joined.collect() if r.quantity is not None}
    assert got == want


def test_asof_join_against_brute_force_with_hot_key(spark):
    # Made-up versions: key 1 has a long history (most rows), other keys a few versions with gaps.
    import random
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    vrows, probes = [], []
    for k in range(1, 30):
        t = 0
        for _ in range(400 if k == 1 else rnd.randint(0, 4)):
            start = t + rnd.randint(0, 3)  # a gap of 0..3 hours between versions
            end = start + rnd.randint(1, 5)
            vrows.append((k, rnd.randint(1, 9), base + dt.timedelta(hours=start), base + dt.timedelta(hours=end)))
            t = end
        if vrows and vrows[-1][0] == k and rnd.random() < 0.5:  # an open current version
            k_, q, s, _ = vrows[-1]
            vrows[-1] = (k_, q, s, None)
        for j in range(60 if k == 1 else 5):
            probes.append((len(probes), k, base + dt.timedelta(hours=rnd.randint(-2, t + 3))))
    probes.append((len(probes), 99, base))  # a key without versions
    vers = spark.createDataFrame(vrows, "txn_id bigint, quantity int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    pdf = spark.createDataFrame(probes, "probe_id bigint, txn_id bigint, ts timestamp_ntz")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r.probe_id: r.quantity for r in V.asof_join(pdf, vers.repartition(7), "txn_id", "ts", ["quantity"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(got) == len(probes)
    for pid, k, ts in probes:
        live = [q for kk, q, s, e in vrows if kk == k and s <= ts and (e is None or e > ts)]
        assert got[pid] == (live[0] if live else None), (pid, k, ts)


def test_version_changes_on_odd_tables(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(Hs.version_changes(spark, odd), duck_for(odd), Hs.VERSION_CHANGES_SQL)


@pytest.mark.parametrize("at", ["2021-06-01 00:00:00", "2024-01-01 00:00:00", "2026-12-31 23:59:59"])
def test_as_of_gives_at_most_one_version_per_key(spark, sf_dir, at):
    df = Hs.temporal_as_of(spark, sf_dir, at=at)
    assert df.groupBy("txn_id").count().filter("count > 1").isEmpty()
