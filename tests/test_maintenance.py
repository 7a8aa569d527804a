"""Jobs that change, mask, migrate and compare tables: DuckDB references, and small made-up tables for their rules."""

import datetime as dt
import uuid

import pytest

from conftest import assert_columns, assert_same_rows, duck_for
from stratum.plans import catalogue, masking, org, sales, search, spatial, summary, table_migration, versioning
from stratum.plans.table_migration import REJECTS, Target
from stratum.sources.store import TableStore, output_root
from stratum.sources.tables import SCHEMAS

CASES = [
    (versioning.apply_txn_changes, versioning.APPLY_TXN_CHANGES_SQL,
     "txn_id bigint, version_no int, quantity int, unit_price decimal(18,4), discount_pct decimal(5,4), payment_status string, "
     "valid_from timestamp_ntz, valid_to timestamp_ntz"),
    (search.specification_search, search.SPECIFICATION_SEARCH_SQL, "product_id bigint, product_name string, matched_terms int, score double"),
    (masking.apply_masking_policy, masking.APPLY_MASKING_POLICY_SQL, "table_name string, record_key bigint, column_name string, masked string"),
    (org.org_chart_drift, org.ORG_CHART_DRIFT_SQL,
     "org_node string, employee_id bigint, chart_manager_id bigint, manager_id bigint, problems array<string>"),
    (org.org_paths_cycles, org.ORG_PATHS_CYCLES_SQL,
     "employee_id bigint, full_name string, department string, job_title string, salary decimal(18,2), level int, name_path string, "
     "id_path string, cumulative_salary decimal(38,2), indented string, cut_reports bigint"),
    (summary.maintain_sales_summary, summary.MAINTAIN_SALES_SUMMARY_SQL,
     "month_start date, category string, txn_count bigint, customers bigint, revenue decimal(28,2), changed_txns bigint"),
    (spatial.propose_sellers, spatial.PROPOSE_SELLERS_SQL, "txn_id bigint, matched_txn_id bigint, employee_id bigint, distance_m bigint"),
]


@pytest.fixture
def store(spark):
    return TableStore(spark, f"{output_root(spark)}/{uuid.uuid4().hex}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, folder, fn, sql, cols):
    source = sf_dir.replace("sf0.01", folder)
    df = fn(spark, source)
    assert_columns(df, cols)
    assert_same_rows(df, duck_for(source), sql)


def test_changes_build_on_each_other(spark, store):
    def at(hour):
        return dt.datetime(2024, 1, 1, hour)

    columns = [f.split()[0] for f in SCHEMAS["txns"].split(", ")]
    row = dict.fromkeys(columns) | {"customer_id": 1, "quantity": 2, "payment_status": "new", "valid_from": at(5)}
    txns = spark.createDataFrame([tuple((row | {"txn_id": i}).values()) for i in (1, 2, 3)], SCHEMAS["txns"])
    txns = txns.select(*columns)
    history = spark.createDataFrame([(1, 1, None, None, "old", at(1), at(5))], SCHEMAS["txn_history"])
    changes = spark.createDataFrame([
        (1, at(6), "1", 1, False, "paid"), (2, at(7), "1", 1, False, None), (3, at(7), "1", 1, False, "sent"), (4, at(9), "1", 1, True, None),
        (5, at(10), "1", 1, False, "late"), (6, at(4), "2", 2, False, "early"), (7, None, "2", 2, True, None), (8, at(6), "9", 9, True, None),
        (9, at(8), "2", 2, False, None)],
        "log_id bigint, event_time timestamp_ntz, record_id string, txn_id bigint, is_delete boolean, status string")
    for _ in range(2):  # the second run finds the first one's tables
        current, past = versioning.apply_changes(store, txns, history, changes, "once")
        versions = {}
        for r in versioning.numbered_versions(current, past).orderBy("txn_id", "version_no").collect():
            versions.setdefault(r.txn_id, []).append((r.payment_status, r.valid_from.hour, r.valid_to and r.valid_to.hour))
        assert versions == {1: [("old", 1, 5), ("new", 5, 6), ("paid", 6, 7), ("sent", 7, 9)],
                            2: [("new", 5, 8), ("new", 8, None)], 3: [("new", 5, None)]}
        assert {r.txn_id: r.payment_status for r in current.collect()} == {2: "new", 3: "new"}
    rejected = {r.log_id: r.reason for r in store.read("rejected_changes", "once").collect()}
    assert rejected == {5: "closed", 6: "early", 7: "time", 8: "closed"}


def test_search_ignores_case_order_and_stop_words(spark, sf_dir):
    def found(query):
        return sorted((r.product_id, round(r.score, 9)) for r in search.specification_search(spark, sf_dir, query).collect())

    assert found("Support SERVER the server") == found("server support")
    assert found("the of AND") == [] == found("")


def test_masking_keeps_other_columns_and_counts_characters(spark):
    rows = spark.createDataFrame([(1, "é😀b", "ab", True, "x"), (2, None, "a", None, None)], "id int, a string, b string, c boolean, d string")
    rules = [masking.MaskingRule("t", "a", "partial", 1, "-", 1), masking.MaskingRule("t", "b", "partial", 1, "**", 1), masking.MaskingRule("t", "c", "default")]
    assert [tuple(r) for r in masking.masked_table(rows, rules).collect()] == [(1, "é-b", "a**b", False, "x"), (2, None, "**", None, None)]
    with pytest.raises(ValueError):
        masking.masked_table(rows, [masking.MaskingRule("t", "missing", "default")])


def test_one_chart_row_for_each_problem(spark):
    chart = spark.createDataFrame([("/1/", 1, "T", "D"), ("/1/1/", 2, "T", "D"), ("/1/2/", 3, "t", "D"), ("/1/3/", 4, "T", None), ("/1/4/", 99, "x", "x"),
                                   ("/1/2/1/", 5, "T", "D"), ("/2/", 6, "T", "D"), ("/3/", 6, "T", "D")],
                                  "org_node string, employee_id bigint, position_title string, department string")
    employees = spark.createDataFrame([(i, m, "T", "D") for i, m in ((1, None), (2, 1), (3, 1), (4, 1), (5, 1), (6, None), (7, 1))],
                                      "employee_id bigint, manager_id bigint, job_title string, department string")
    got = {(r.org_node, r.employee_id): r.problems for r in org.chart_drift(chart, employees, employees.select("employee_id")).collect()}
    assert got == {("/1/2/", 3): ["title"], ("/1/3/", 4): ["department"], ("/1/4/", 99): ["employee"], ("/1/2/1/", 5): ["manager"],
                   ("/2/", 6): ["repeated"], ("/3/", 6): ["repeated"], (None, 7): ["missing"]}


def test_values_that_do_not_fit_are_set_aside(spark, store):
    targets = {"id": Target("bigint"), "price": Target("decimal(5,2)"), "name": Target("string", 3), "doc": Target("string", None, "json"),
               "day": Target("date"), "size": Target("double")}
    rows = [("1", "1.50", "é😀b", '{"a":1,"a":[NULL]}', "2024-02-30", "NaN"), ("2", "1.505", "long", '{"a":1} x', "2024-02-29", "1e3"),
            ("x", " 1", None, "12", None, "1,5"), ("4", "1234.5", "", "NaN", "2024-1", None)]
    extract = spark.createDataFrame(rows, "id string, price string, name string, doc string, day string, size string")
    report = table_migration.migrate(store, {"t": extract, "empty": extract.limit(0)}, "k", {"t": targets, "empty": targets}).collect()
    counts = {r.column_name: (r.row_count, r.null_count, r.rejected_count) for r in report if r.table_name == "t"}
    assert counts["id"] == (4, 0, 1) and counts["price"] == (4, 0, 3) and counts["name"] == (4, 1, 1) and counts["doc"] == (4, 0, 3)
    assert {r.column_name: (r.row_count, r.null_count, r.rejected_count) for r in report if r.table_name == "empty"} == dict.fromkeys(targets, (0, 0, 0))
    bad = {(r.row_key, r.column_name): r.raw_value for r in store.read("migration_rejected_values", "k").collect()}
    assert bad["2", "price"] == "1.505" and bad["x", "id"] == "x" and ("2", "day") not in bad
    assert REJECTS in store.read("migrated_t", "k").columns


def test_only_differing_ranges_are_compared(spark, store):
    source = spark.range(-50, 950).selectExpr("id", "concat('n', id) AS name", "IF(id = 7, double('NaN'), id / 3) AS x")
    assert table_migration.differing_cells(store, "same", source, source.orderBy("name"), "k", 100).count() == 0
    copy = source.filter("id <> -50").selectExpr("id", "IF(id = 250, NULL, name) AS name", "x")
    cells = table_migration.differing_cells(store, "changed", source, copy, "k", 100).collect()
    assert sorted((r.range_no, r.key, r.column_name, r.source_value, r.copy_value) for r in cells) == [
        (-1, -50, "id", "-50", None), (2, 250, "name", "n250", None)]
    ranges = store.read("differing_ranges_changed", "k")
    assert {r.range_no for r in ranges.collect()} == {-1, 2}
    plan = table_migration.compared_rows(source, copy, ranges, 100)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, "each side is shuffled once, for the comparison"


def test_checksums_are_exact_sums_of_hashes(spark):
    rows = spark.range(1000).selectExpr("id", "IF(id % 7 = 0, NULL, concat('n', id)) AS name")
    rows = rows.unionByName(rows.limit(10))
    sums = table_migration.range_checksums(rows, "id", 300)
    hashes = rows.selectExpr("id DIV 300 AS range_no", "xxhash64(id) AS id", "xxhash64(id, name, name IS NULL) AS name").collect()
    want = {(r.range_no, c): 0 for r in hashes for c in ("id", "name")}
    for r in hashes:
        want[r.range_no, "id"] += r.id
        want[r.range_no, "name"] += r.name
    assert {(r.range_no, r.column_name): int(r.checksum) for r in sums.collect()} == want
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum(cast(xxhash64" not in plan, "decimals are added up for every row"


def test_repeated_and_null_keys_are_compared(spark, store):
    rows = [(1, "a"), (1, "a"), (2, None), (2, None), (None, "b"), (150, "c")]
    source = spark.createDataFrame(rows, "id bigint, name string")
    copy = spark.createDataFrame([*rows[:3], (2, "x"), *rows[4:]], "id bigint, name string")
    cells = table_migration.differing_cells(store, "repeated", source, copy, "k", 100).collect()
    assert [(r.range_no, r.key, r.column_name, r.source_value, r.copy_value) for r in cells] == [(0, 2, "name", None, "x")] * 2


def test_merge_takes_the_latest_priced_row(spark, tmp_path):
    """Made-up feed: null and negative prices, a missing import time, and a later row for one key."""
    def save(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))

    def feed(source_id, key, price, day):
        return source_id, f" ext-{key}", f"name {source_id}", "c", price, "I", False, day and dt.datetime(2024, 1, day)

    from decimal import Decimal as D
    save("products", [(1, "old", "c", None, D(5), None, None, 1, 1, False, None)])
    save("etl_feed", [feed(1, 1, D(6), 1), feed(2, 1, D(7), 3), feed(3, 1, None, 4), feed(4, 1, D(-1), 5), feed(5, 2, D(8), None), feed(6, 3, None, 1)])
    rows = {r.source_key: r for r in catalogue.merge_product_output(spark, str(tmp_path)).collect()}
    assert set(rows) == {1, 2} and (rows[1].new_name, rows[1].new_price, rows[1].action) == ("name 2", D(7), "UPDATE")
    assert (rows[2].action, rows[2].new_price) == ("INSERT", D(8))


def test_monthly_revenue_grows_by_new_rows_alone(spark, sf_dir, store):
    txns = spark.read.schema(SCHEMAS["txns"]).parquet(f"{sf_dir}/txns.parquet")
    first, second = txns.filter("txn_id % 3 <> 0"), txns.filter("txn_id % 3 = 0")
    store.commit(sales.monthly_revenue_summary(first), "monthly_revenue", "first")
    for _ in range(2):  # a rerun adds nothing
        got = sales.extend_monthly_revenue(store, "first", second, "second")
        assert_same_rows(got, duck_for(sf_dir), sales.MONTHLY_REVENUE_SQL)


def test_nearest_across_the_date_line_and_at_the_poles(spark):
    from stratum.operators.spatial import nearest_within

    points = spark.createDataFrame([(0.0, 180.0), (90.0, 12.0), (-90.0, 0.0), (10.0, 370.0), (45.0, 45.0), (91.0, 0.0), (float("nan"), 1.0)],
                                   "latitude double, longitude double")
    crowd = [(100 + i, 10.0 + i % 40 * 1e-5, 10.0 + i // 40 * 1e-5, 7) for i in range(4000)]  # many rows close to one point
    known = spark.createDataFrame([(1, 0.0, -179.99, 1), (5, 0.0, -179.99, 2), (2, 90.0, -77.0, 3), (3, -89.9, 100.0, 4), (4, 44.0, 45.0, 5), *crowd],
                                  "id bigint, latitude double, longitude double, value bigint")
    got = {(round(r.lat), round(r.lon)): tuple(r.nearest) for r in nearest_within(points, known, 25_000).collect()}
    assert got == {(0, 180): (1112, 1, 1), (90, 0): (0, 2, 3), (-90, 0): (11120, 3, 4), (10, 10): (0, 100, 7)}
