"""Organisation hierarchy queries: paths, closure, rollups, integrity, CONNECT BY, tree paths.

All adjacency-list queries derive from one pointer-doubling walk (``operators.hierarchy.ancestry``),
so a deep chain costs log2(depth) shuffle rounds, and cycles, self-managers and missing managers end
walks instead of looping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import hierarchy as H
from stratum.operators.ordering import with_ordinal
from stratum.plans.common import Tables, param_key

# Employee columns carried along every walk, enough for all the hierarchy queries.
_CARRY = ["full_name", "department", "job_title", "salary"]


def _walks(t: Tables, carry=None) -> DataFrame:
    """The ancestor walk of the employee table, computed once per version of the employee files and
    kept as a written table that all hierarchy queries of this module read."""
    store = t.store()
    key = param_key("ancestry", *_CARRY)
    path = store.committed("employee_ancestry", key)
    if path is None:
        path = store.commit(H.ancestry(t.employees, _CARRY), "employee_ancestry", key)
    return t.spark.read.parquet(path)


def _path_text(path: Column, field: str, sep: str) -> Column:
    return F.array_join(F.transform(path, lambda x: x[field].cast("string")), sep)


# ---------------------------------------------------------------- root paths

def org_paths(spark: SparkSession, source_dir: str, max_level: int = 10) -> DataFrame:
    """Employees reached from the roots down to ``max_level`` with name path, id path, level,
    cumulative salary (NULL when any salary on the path is NULL) and an indented name."""
    t = Tables(spark, source_dir)
    paths = H.root_paths(_walks(t)).filter(F.size("walk") <= max_level)
    cum = F.aggregate(F.col("path"), F.lit(0).cast("decimal(38,2)"),
                      lambda acc, x: (acc + x["salary"]).cast("decimal(38,2)"))
    emp = t.employees.select("employee_id", "full_name", "department", "job_title", "salary")
    rows = paths.select(
        F.col("id").alias("employee_id"), F.size("walk").cast("int").alias("level"),
        _path_text(F.col("path"), "full_name", " > ").alias("name_path"),
        _path_text(F.col("path"), "id", ".").alias("id_path"), cum.alias("cumulative_salary"))
    out = rows.join(emp, "employee_id")
    return out.select("employee_id", "full_name", "department", "job_title", "salary", "level", "name_path",
                      "id_path", "cumulative_salary",
                      F.concat(F.repeat(F.lit("  "), F.col("level")), F.col("full_name")).alias("indented"))


ORG_PATHS_SQL = """
WITH RECURSIVE r AS (
  SELECT employee_id, 0 AS level, full_name AS name_path, CAST(employee_id AS VARCHAR) AS id_path,
         CAST(salary AS DECIMAL(38,2)) AS cum
  FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, r.level + 1, r.name_path || ' > ' || e.full_name, r.id_path || '.' || CAST(e.employee_id AS VARCHAR),
         CAST(r.cum + e.salary AS DECIMAL(38,2))
  FROM r JOIN employees e ON e.manager_id = r.employee_id
  WHERE r.level < 10 AND e.employee_id <> e.manager_id)
SELECT e.employee_id, e.full_name, e.department, e.job_title, e.salary, CAST(r.level AS INTEGER) AS level,
       r.name_path, r.id_path, r.cum AS cumulative_salary, repeat('  ', r.level) || e.full_name AS indented
FROM r JOIN employees e ON e.employee_id = r.employee_id
"""


def org_paths_cycles(spark: SparkSession, source_dir: str, max_level: int = 10) -> DataFrame:
    """``org_paths`` with ``cut_reports``: how many direct reports of an employee at ``max_level`` were left out.

    Cycles are never entered, since no root leads into one; the cap only ever cuts deep branches."""
    reports = Tables(spark, source_dir).employees.filter("manager_id IS NOT NULL").groupBy(F.col("manager_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("reports"))
    cut = F.when(F.col("level") == max_level, F.coalesce("reports", F.lit(0))).otherwise(0).cast("bigint")
    return org_paths(spark, source_dir, max_level).join(reports, "employee_id", "left").withColumn("cut_reports", cut).drop("reports")


ORG_PATHS_CYCLES_SQL = f"""
SELECT p.*, CASE WHEN p.level = 10 THEN (SELECT count(*) FROM employees e WHERE e.manager_id = p.employee_id) ELSE 0 END AS cut_reports
FROM ({ORG_PATHS_SQL}) p
"""


def org_depth_from_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee reachable from a root, without a depth cap; depth = ids on the path."""
    t = Tables(spark, source_dir)
    paths = H.root_paths(_walks(t))
    return paths.select(
        F.col("id").alias("employee_id"), F.col("node")["full_name"].alias("full_name"),
        _path_text(F.col("path"), "full_name", " -> ").alias("name_path"),
        _path_text(F.col("path"), "id", ",").alias("id_path"),
        F.size("path").cast("int").alias("depth"))


ORG_DEPTH_FROM_PATH_SQL = """
WITH RECURSIVE r AS (
  SELECT employee_id, full_name AS name_path, CAST(employee_id AS VARCHAR) AS id_path, 1 AS depth
  FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, r.name_path || ' -> ' || e.full_name, r.id_path || ',' || CAST(e.employee_id AS VARCHAR), r.depth + 1
  FROM r JOIN employees e ON e.manager_id = r.employee_id WHERE e.employee_id <> e.manager_id)
SELECT r.employee_id, e.full_name, r.name_path, r.id_path, CAST(r.depth AS INTEGER) AS depth
FROM r JOIN employees e ON e.employee_id = r.employee_id
"""


def tree_paths(anc: DataFrame) -> DataFrame:
    """Path table from an ancestor walk: for each employee reachable from a root, the ids from the root down."""
    paths = H.root_paths(anc)
    ids = F.transform("path", lambda x: x["id"])
    return paths.select(
        F.col("id").alias("employee_id"), ids.alias("path"), F.size("path").cast("int").alias("depth"),
        F.element_at(ids, 1).alias("root_id"),
        F.when(F.size("path") > 1, F.element_at(ids, -2)).cast("bigint").alias("parent_id"))


def materialise_tree_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the path table, so subtree / ancestor questions become prefix tests."""
    t = Tables(spark, source_dir)
    path = t.store().commit(tree_paths(_walks(t)), "employee_tree_paths", param_key("tree_paths"))
    return spark.read.parquet(path)


MATERIALISE_TREE_PATH_SQL = """
WITH RECURSIVE r AS (
  SELECT employee_id, [employee_id] AS path FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, list_append(r.path, e.employee_id)
  FROM r JOIN employees e ON e.manager_id = r.employee_id WHERE e.employee_id <> e.manager_id)
SELECT employee_id, path, CAST(len(path) AS INTEGER) AS depth, path[1] AS root_id,
       CASE WHEN len(path) > 1 THEN path[len(path) - 1] END AS parent_id
FROM r
"""


# ---------------------------------------------------------------- closure family

def org_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transitive closure of manager links: (ancestor, descendant, shortest distance, label)."""
    t = Tables(spark, source_dir)
    pairs = H.closure(_walks(t))
    return pairs.select(
        "ancestor_id", "descendant_id", F.col("ancestor")["full_name"].alias("manager_name"),
        F.col("descendant")["full_name"].alias("subordinate_name"),
        F.col("descendant")["department"].alias("department"), "distance",
        F.when(F.col("distance") == 1, "Direct").otherwise("Indirect").alias("relationship"))


_CLOSURE_CTE = """
WITH RECURSIVE edge AS (
  SELECT e.manager_id AS a, e.employee_id AS d FROM employees e JOIN employees m ON m.employee_id = e.manager_id
  WHERE e.manager_id <> e.employee_id),
c AS (
  SELECT a, d, 1 AS dist, [a, d] AS seen FROM edge
  UNION ALL
  SELECT c.a, edge.d, c.dist + 1, list_append(c.seen, edge.d)
  FROM c JOIN edge ON edge.a = c.d WHERE NOT list_contains(c.seen, edge.d)),
cl AS (SELECT a, d, min(dist) AS dist FROM c WHERE a <> d GROUP BY a, d)
"""

ORG_CLOSURE_SQL = _CLOSURE_CTE + """
SELECT cl.a AS ancestor_id, cl.d AS descendant_id, m.full_name AS manager_name, s.full_name AS subordinate_name,
       s.department, CAST(cl.dist AS INTEGER) AS distance, CASE WHEN cl.dist = 1 THEN 'Direct' ELSE 'Indirect' END AS relationship
FROM cl JOIN employees m ON m.employee_id = cl.a JOIN employees s ON s.employee_id = cl.d
"""


def manager_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every manager, all subordinates at any depth with their level (closure joined to names)."""
    t = Tables(spark, source_dir)
    pairs = H.closure(_walks(t))
    return pairs.select(
        F.col("ancestor_id").alias("manager_id"), F.col("ancestor")["full_name"].alias("manager_name"),
        F.col("descendant_id").alias("subordinate_id"), F.col("descendant")["full_name"].alias("subordinate_name"),
        F.col("descendant")["job_title"].alias("job_title"), F.col("descendant")["salary"].alias("salary"),
        F.col("distance").alias("sub_level"))


MANAGER_HIERARCHY_SQL = _CLOSURE_CTE + """
SELECT cl.a AS manager_id, m.full_name AS manager_name, cl.d AS subordinate_id, s.full_name AS subordinate_name,
       s.job_title, s.salary, CAST(cl.dist AS INTEGER) AS sub_level
FROM cl JOIN employees m ON m.employee_id = cl.a JOIN employees s ON s.employee_id = cl.d
"""


def org_rollup(spark: SparkSession, source_dir: str, top: int = 50) -> DataFrame:
    """Top ``top`` employees by team cost (own salary + salaries of rows naming them as manager),
    with the number of distinct subordinates at any depth."""
    t = Tables(spark, source_dir)
    emp = t.employees
    subs = H.closure(_walks(t)).groupBy(F.col("ancestor_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("total_subordinates"))
    direct = emp.filter(F.col("manager_id").isNotNull()).groupBy(F.col("manager_id").alias("employee_id")).agg(
        F.sum(F.coalesce(F.col("salary"), F.lit(0))).alias("direct_cost"))
    rows = emp.join(subs, "employee_id", "left").join(direct, "employee_id", "left")
    rows = rows.select(
        "employee_id", "full_name", "department", "job_title", "salary",
        F.coalesce("total_subordinates", F.lit(0)).cast("bigint").alias("total_subordinates"),
        (F.coalesce(F.col("salary"), F.lit(0)) + F.coalesce(F.col("direct_cost"), F.lit(0))).cast("decimal(38,2)")
        .alias("team_cost"))
    order = [F.col("team_cost").desc(), F.col("employee_id")]
    best = rows.orderBy(*order).limit(top)  # bounded top-k; numbering the k rows needs no wide window
    ranked = best.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank_no").cast("int"), "employee_id", "full_name", "department", "job_title", "salary",
                         "total_subordinates", "team_cost")


ORG_ROLLUP_SQL = _CLOSURE_CTE + """,
sub AS (SELECT a AS employee_id, count(*) AS n FROM cl GROUP BY a),
dir AS (SELECT manager_id AS employee_id, sum(coalesce(salary, 0)) AS s FROM employees WHERE manager_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT e.employee_id, e.full_name, e.department, e.job_title, e.salary, coalesce(sub.n, 0) AS total_subordinates,
         CAST(coalesce(e.salary, 0) + coalesce(dir.s, 0) AS DECIMAL(38,2)) AS team_cost
  FROM employees e LEFT JOIN sub USING (employee_id) LEFT JOIN dir USING (employee_id))
SELECT CAST(row_number() OVER (ORDER BY team_cost DESC, employee_id) AS INTEGER) AS rank_no, * FROM r
ORDER BY team_cost DESC, employee_id LIMIT 50
"""


# ---------------------------------------------------------------- integrity, leaves, CONNECT BY

def org_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with a broken reporting line: self, missing_manager, cycle or unreachable."""
    anc = _walks(Tables(spark, source_dir))
    emp_ids = anc.select(F.col("id").alias("m_id"))
    rows = anc.join(emp_ids, anc["parent"] == emp_ids["m_id"], "left")
    problem = (F.when(F.col("parent") == F.col("id"), "self")
               .when(F.col("parent").isNotNull() & F.col("m_id").isNull(), "missing_manager")
               .when(F.col("on_cycle"), "cycle")
               .when(F.col("end") != "root", "unreachable"))
    out = rows.select(F.col("id").alias("employee_id"), F.col("parent").alias("manager_id"), problem.alias("problem"))
    return out.filter(F.col("problem").isNotNull())


def anti_join_leaves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees who are not the manager of any other employee row (NOT IN, made null-safe)."""
    emp = Tables(spark, source_dir).employees
    managers = emp.filter(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id"))) \
        .select(F.col("manager_id").alias("employee_id")).distinct()
    return emp.join(managers, "employee_id", "left_anti").select("employee_id", "full_name", "department", "job_title")


ANTI_JOIN_LEAVES_SQL = """
SELECT employee_id, full_name, department, job_title FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM employees s WHERE s.manager_id = e.employee_id AND s.employee_id <> e.employee_id)
"""


def connect_by(spark: SparkSession, source_dir: str, start: str = "manager_id IS NULL", nocycle: bool = True) -> DataFrame:
    """CONNECT BY PRIOR employee_id = manager_id START WITH ``start`` NOCYCLE ORDER SIBLINGS BY full_name.

    ``start`` is a SQL predicate over employee columns. Rows repeat once per path from a start row."""
    emp = Tables(spark, source_dir).employees
    rows = H.connect_by(emp, F.expr(start), ["full_name"], ["full_name"], nocycle=nocycle)
    return rows.select(
        F.col("id").alias("employee_id"), F.col("parent").alias("manager_id"),
        F.element_at("path", -1)["full_name"].alias("full_name"), "level",
        F.concat(F.lit("/"), _path_text(F.col("path"), "full_name", "/")).alias("sys_path"),
        F.col("is_leaf").cast("int"), F.col("is_cycle").cast("int"), "sibling_order")


CONNECT_BY_SQL = """
WITH RECURSIVE r AS (
  SELECT employee_id, manager_id, full_name, 1 AS level, '/' || full_name AS sys_path, [employee_id] AS seen,
         [struct_pack(n := full_name, i := employee_id)] AS sk
  FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, e.manager_id, e.full_name, r.level + 1, r.sys_path || '/' || e.full_name,
         list_append(r.seen, e.employee_id), list_append(r.sk, struct_pack(n := e.full_name, i := e.employee_id))
  FROM r JOIN employees e ON e.manager_id = r.employee_id WHERE NOT list_contains(r.seen, e.employee_id))
SELECT r.employee_id, r.manager_id, r.full_name, CAST(r.level AS INTEGER) AS level, r.sys_path,
  CASE WHEN EXISTS (SELECT 1 FROM employees c WHERE c.manager_id = r.employee_id AND NOT list_contains(r.seen, c.employee_id))
       THEN 0 ELSE 1 END AS is_leaf,
  CASE WHEN EXISTS (SELECT 1 FROM employees c WHERE c.manager_id = r.employee_id AND list_contains(r.seen, c.employee_id))
       THEN 1 ELSE 0 END AS is_cycle,
  row_number() OVER (ORDER BY r.sk) AS sibling_order
FROM r
"""


# ---------------------------------------------------------------- materialised org chart

def _segments(path: Column) -> Column:
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: s.cast("int"))


def org_nodes(spark: SparkSession, source_dir: str, subtree: str = "/1/") -> DataFrame:
    """Nodes of the materialised org chart with level, parent path, subtree flag and depth-first rank.

    Depth-first order is the order of the segment arrays (number by number, prefix first), not of
    the path strings, where '/1/10/' would sort before '/1/2/'."""
    t = Tables(spark, source_dir)
    sub = [int(s) for s in subtree.strip("/").split("/") if s]
    chart = t.org_chart.withColumn("_seg", _segments(F.col("org_node")))
    joined = chart.join(t.employees.select("employee_id", "full_name", "job_title"), "employee_id")
    seg = F.col("_seg")
    n = F.size(seg)
    parent = F.when(n <= 1, F.lit("/")).otherwise(
        F.concat(F.lit("/"), F.array_join(F.transform(F.slice(seg, 1, n - 1), lambda x: x.cast("string")), "/"), F.lit("/")))
    target = F.array(*[F.lit(s) for s in sub]).cast("array<int>")
    under = (n >= len(sub)) & (F.slice(seg, 1, max(len(sub), 1)) == target) if sub else F.lit(True)
    rows = joined.select("org_node", n.cast("int").alias("org_level"), parent.alias("parent_path"), "employee_id",
                         "full_name", "job_title", "position_title", under.alias("under_subtree"), "_seg")
    ranked = with_ordinal(rows, [F.col("_seg"), F.col("org_node")], "dfs_rank")
    return ranked.drop("_seg")


ORG_NODES_SQL = """
WITH n AS (
  SELECT o.org_node, o.employee_id, o.position_title, e.full_name, e.job_title,
         list_transform(list_filter(string_split(o.org_node, '/'), lambda x: x <> ''), lambda x: CAST(x AS INTEGER)) AS seg
  FROM org_chart o JOIN employees e ON e.employee_id = o.employee_id)
SELECT org_node, CAST(len(seg) AS INTEGER) AS org_level,
  CASE WHEN len(seg) <= 1 THEN '/' ELSE '/' || array_to_string(seg[1:len(seg) - 1], '/') || '/' END AS parent_path,
  employee_id, full_name, job_title, position_title, (len(seg) >= 1 AND seg[1:1] = [1]) AS under_subtree,
  row_number() OVER (ORDER BY seg, org_node) AS dfs_rank
FROM n
"""


def chart_drift(chart: DataFrame, employees: DataFrame, in_tree: DataFrame) -> DataFrame:
    """Nodes of ``chart`` that disagree with ``employees``, and employees of ``in_tree`` (employee_id) without a node.

    ``problems`` lists, in this order: 'missing' (no node), 'employee' (the node's employee is unknown; nothing else can be
    compared then), 'repeated' (another node has the same employee), 'manager', 'title' and 'department'."""
    emp = employees.select("employee_id", "manager_id", "job_title", F.col("department").alias("emp_department"), F.lit(True).alias("known"))
    parents = chart.select(F.col("org_node").alias("parent_node"), F.col("employee_id").alias("chart_manager_id"))
    copies = chart.groupBy("employee_id").agg(F.count(F.lit(1)).alias("nodes"))
    rows = (chart.withColumn("parent_node", F.regexp_replace("org_node", "[^/]+/$", ""))
            .join(parents, "parent_node", "left").join(emp, "employee_id", "left").join(copies, "employee_id", "left"))
    found = [(F.col("nodes") > 1, "repeated"), (~F.col("chart_manager_id").eqNullSafe(F.col("manager_id")), "manager"),
             (~F.col("position_title").eqNullSafe(F.col("job_title")), "title"),
             (~F.col("department").eqNullSafe(F.col("emp_department")), "department")]
    listed = F.array_compact(F.array(*[F.when(wrong, name) for wrong, name in found]))
    problems = F.when(F.col("known"), listed).otherwise(F.array(F.lit("employee")))
    columns = ["org_node", "employee_id", "chart_manager_id", "manager_id"]
    nodes = rows.select(*columns, problems.alias("problems")).filter(F.size("problems") > 0)
    missing = in_tree.join(chart, "employee_id", "left_anti").join(employees, "employee_id").select(
        F.lit(None).cast("string").alias("org_node"), "employee_id", F.lit(None).cast("bigint").alias("chart_manager_id"), "manager_id",
        F.array(F.lit("missing")).alias("problems"))
    return nodes.unionByName(missing)


def org_chart_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the materialised org chart no longer matches the employee table it copies."""
    t = Tables(spark, source_dir)
    in_tree = _walks(t).filter("end = 'root'").select(F.col("id").alias("employee_id"))
    return chart_drift(t.org_chart, t.employees, in_tree)


ORG_CHART_DRIFT_SQL = """
WITH RECURSIVE tree AS (
  SELECT employee_id FROM employees WHERE manager_id IS NULL
  UNION ALL SELECT e.employee_id FROM tree JOIN employees e ON e.manager_id = tree.employee_id),
n AS (
  SELECT o.*, p.employee_id AS chart_manager_id, e.employee_id IS NOT NULL AS known, e.manager_id, e.job_title, e.department AS dept,
         count(*) OVER (PARTITION BY o.employee_id) AS nodes
  FROM org_chart o LEFT JOIN org_chart p ON p.org_node = regexp_replace(o.org_node, '[^/]+/$', '')
  LEFT JOIN employees e ON e.employee_id = o.employee_id)
SELECT org_node, employee_id, chart_manager_id, manager_id, problems FROM (
  SELECT *, CASE WHEN NOT known THEN ['employee'] ELSE list_filter([
    CASE WHEN nodes > 1 THEN 'repeated' END, CASE WHEN chart_manager_id IS DISTINCT FROM manager_id THEN 'manager' END,
    CASE WHEN position_title IS DISTINCT FROM job_title THEN 'title' END,
    CASE WHEN department IS DISTINCT FROM dept THEN 'department' END], lambda x: x IS NOT NULL) END AS problems FROM n)
WHERE len(problems) > 0
UNION ALL
SELECT NULL, e.employee_id, NULL, e.manager_id, ['missing'] FROM employees e
WHERE e.employee_id IN (SELECT employee_id FROM tree) AND e.employee_id NOT IN (SELECT employee_id FROM org_chart WHERE employee_id IS NOT NULL)
"""


# ---------------------------------------------------------------- source-shape restore

def restore_source_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees back in the source system's shape: source names and types, IsActive, OrgLevel."""
    t = Tables(spark, source_dir)
    emp = t.employees
    depth = tree_paths(_walks(t)).select("employee_id", "depth")
    rows = emp.join(depth, "employee_id", "left")
    return rows.select(
        F.col("employee_id").alias("EmployeeID"), F.col("manager_id").alias("ManagerID"),
        F.col("full_name").alias("FullName"), F.col("department").alias("Department"),
        F.col("salary").alias("Salary"), F.col("hire_date").cast("timestamp_ntz").alias("HireDate"),
        F.col("termination_date").alias("TerminationDate"),
        F.when(F.col("termination_date").isNull(), 1).otherwise(0).cast("int").alias("IsActive"),
        F.col("depth").cast("int").alias("OrgLevel"))
