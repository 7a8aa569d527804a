"""Hierarchy queries against recursive DuckDB references, plus edge cases on made-up trees."""

import pytest

from conftest import assert_columns, assert_same_rows
from stratum.operators import hierarchy as H
from stratum.plans import org

CASES = [
    (org.org_paths, org.ORG_PATHS_SQL,
     "employee_id bigint, full_name string, department string, job_title string, salary decimal(18,2), level int, "
     "name_path string, id_path string, cumulative_salary decimal(38,2), indented string"),
    (org.org_depth_from_path, org.ORG_DEPTH_FROM_PATH_SQL,
     "employee_id bigint, full_name string, name_path string, id_path string, depth int"),
    (org.materialise_tree_path, org.MATERIALISE_TREE_PATH_SQL,
     "employee_id bigint, path array<bigint>, depth int, root_id bigint, parent_id bigint"),
    (org.org_closure, org.ORG_CLOSURE_SQL,
     "ancestor_id bigint, descendant_id bigint, manager_name string, subordinate_name string, department string, "
     "distance int, relationship string"),
    (org.manager_hierarchy, org.MANAGER_HIERARCHY_SQL,
     "manager_id bigint, manager_name string, subordinate_id bigint, subordinate_name string, job_title string, "
     "salary decimal(18,2), sub_level int"),
    (org.org_rollup, org.ORG_ROLLUP_SQL,
     "rank_no int, employee_id bigint, full_name string, department string, job_title string, salary decimal(18,2), "
     "total_subordinates bigint, team_cost decimal(38,2)"),
    (org.anti_join_leaves, org.ANTI_JOIN_LEAVES_SQL, "employee_id bigint, full_name string, department string, job_title string"),
    (org.connect_by, org.CONNECT_BY_SQL,
     "employee_id bigint, manager_id bigint, full_name string, level int, sys_path string, is_leaf int, is_cycle int, "
     "sibling_order bigint"),
    (org.org_nodes, org.ORG_NODES_SQL,
     "org_node string, org_level int, parent_path string, employee_id bigint, full_name string, job_title string, "
     "position_title string, under_subtree boolean, dfs_rank bigint"),
]


@pytest.mark.parametrize("fn,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, duck, fn, sql, cols):
    df = fn(spark, sf_dir)
    assert_columns(df, cols)
    assert_same_rows(df, duck, sql)


# Made-up reporting lines: a tree, a two-node cycle with a hanger-on, a self-manager, a missing manager
# and a 150-deep chain.
EDGES = ([(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (10, 11), (11, 10), (12, 10), (20, 20), (21, 20), (30, 99)]
         + [(100, None)] + [(100 + i, 99 + i) for i in range(1, 150)])


@pytest.fixture(scope="module")
def edge_emp(spark):
    rows = [(i, m, f"name{i}", 1000.0) for i, m in EDGES]
    return spark.createDataFrame(rows, "employee_id bigint, manager_id bigint, full_name string, salary double")


def test_walk_ends(edge_emp):
    anc = {r.id: r for r in H.ancestry(edge_emp, ["full_name"]).collect()}
    assert [x.id for x in anc[5].walk] == [4, 2, 1] and anc[5].end == "root"
    assert anc[10].on_cycle and anc[11].on_cycle and not anc[12].on_cycle
    assert anc[12].end == "cycle" and [x.id for x in anc[12].walk] == [10, 11]
    assert anc[20].end == "self" and anc[21].end == "self"
    assert anc[30].end == "missing"
    assert len(anc[249].walk) == 149 and anc[249].end == "root"


def test_closure_size_equals_sum_of_depths(edge_emp):
    pairs = H.closure(H.ancestry(edge_emp, []))
    anc = H.ancestry(edge_emp, []).collect()
    assert pairs.count() == sum(len(r.walk) for r in anc)
    assert pairs.filter("ancestor_id = descendant_id").count() == 0


def test_integrity_report(spark, sf_dir, duck):
    df = org.org_integrity_report(spark, sf_dir)
    assert_columns(df, "employee_id bigint, manager_id bigint, problem string")
    got = dict((r.employee_id, r.problem) for r in df.collect())
    selfs = {r[0] for r in duck.execute("select employee_id from employees where manager_id = employee_id").fetchall()}
    assert {k for k, v in got.items() if v == "self"} == selfs
    reachable = {r[0] for r in duck.execute(org.MATERIALISE_TREE_PATH_SQL).fetchall()}
    total = duck.execute("select count(*) from employees").fetchone()[0]
    assert len(got) == total - len(reachable)


def test_connect_by_cycle_flags(spark, edge_emp):
    rows = H.connect_by(edge_emp, edge_emp.employee_id == 10, ["full_name"], ["full_name"]).collect()
    by = {(r.id, r.level): r for r in rows}
    assert set(by) == {(10, 1), (11, 2), (12, 2)}
    assert by[(11, 2)].is_cycle == 1 and by[(11, 2)].is_leaf == 1
    assert by[(10, 1)].is_cycle == 0 and by[(12, 2)].is_leaf == 1
    assert sorted(r.sibling_order for r in rows) == [1, 2, 3]


def test_restore_source_shape(spark, sf_dir, duck):
    df = org.restore_source_shape(spark, sf_dir)
    assert_columns(df, "EmployeeID bigint, ManagerID bigint, FullName string, Department string, Salary decimal(18,2), "
                       "HireDate timestamp_ntz, TerminationDate date, IsActive int, OrgLevel int")
    assert df.count() == duck.execute("select count(*) from employees").fetchone()[0]
