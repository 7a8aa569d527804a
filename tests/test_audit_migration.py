"""Audit-log and migration queries against DuckDB references."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_columns
from stratum.plans import migration as M
from stratum.plans import sales


def test_keyword_search_brute_force(spark, sf_dir, duck):
    df = M.keyword_search(spark, sf_dir, "quantix server")
    assert_columns(df, "rank_no bigint, product_id bigint, product_name string, score double")
    import math
    import regex
    docs = {pid: regex.findall(r"[\p{L}\p{N}]+", " ".join(x or "" for x in (n, c, s)).lower())
            for pid, n, c, s in duck.execute("select product_id, product_name, category, subcategory from products").fetchall()}
    q = ["quantix", "server"]
    dfreq = {t: sum(1 for d in docs.values() if t in d) for t in q}
    want = sorted(((sum(d.count(t) * math.log(len(docs) / dfreq[t]) for t in q), pid) for pid, d in docs.items()
                   if all(t in d for t in q)), key=lambda x: (-x[0], x[1]))
    got = [(r.score, r.product_id) for r in df.orderBy("rank_no").collect()]
    assert [p for _, p in got] == [p for _, p in want]
    assert all(abs(a - b) < 1e-9 for (a, _), (b, _) in zip(got, want))


def test_approx_distinct_within_bound(spark, sf_dir, duck):
    est = {r.employee_id: (r.est_customers, r.txn_count) for r in sales.approx_distinct_customers(spark, sf_dir).collect()}
    exact = {e: (c, n) for e, c, n in duck.execute(
        "select employee_id, count(distinct customer_id), count(*) from txns where employee_id is not null group by 1").fetchall()}
    assert set(est) == set(exact)
    for e, (c, n) in exact.items():
        assert est[e][1] == n and abs(est[e][0] - c) <= 0.05 * c


def test_approx_percentiles_within_rank_bound(spark, sf_dir, duck):
    import math
    df = sales.approx_amount_percentiles(spark, sf_dir)
    from stratum.plans.common import AMOUNT_SQL
    groups = {}
    for cat, amt in duck.execute(f"select p.category, {AMOUNT_SQL.replace('quantity', 't.quantity')} from txns t "
                                 "join products p on p.product_id = t.product_id").fetchall():
        groups.setdefault(cat, []).append(amt)
    for r in df.collect():
        vals = sorted(groups[r.category])
        n = len(vals)
        assert r.n == n
        for got, q in ((r.median_amount, 0.5), (r.p95_amount, 0.95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
