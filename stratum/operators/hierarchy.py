"""Adjacency-list hierarchies: ancestor walks by pointer doubling, and what derives from them.

``ancestry`` gives every node the list of its distinct ancestors, nearest first, and how that walk
ends. It runs in O(log2 depth) rounds: each round a not-yet-finished node appends the walk of the
last ancestor it knows (whose walk covers as many levels again), so a 150-deep chain needs 8 rounds,
not 150. Every round is one shuffle join and is saved to the checkpoint folder to cut lineage.

A manager link counts only when the manager exists and differs from the employee. A walk ends at
  'root'     a node with no manager (the node is reachable from that root),
  'self'     a node that names itself as manager,
  'missing'  a node whose manager does not exist,
  'cycle'    a repeated node (the walk entered a cycle; ``on_cycle`` tells whether the node is on it).
Repeats are removed as they appear, so a walk never holds a node twice and cycles terminate.

Everything else is array arithmetic on the walk: the root path is its reverse, the transitive
closure is its positional explode, CONNECT BY rows are its start-condition positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.ordering import with_ordinal
from stratum.session import checkpoint_root

MAX_ROUNDS = 64


def ancestry(nodes: DataFrame, carry: list[str], id_col: str = "employee_id",
             parent_col: str = "manager_id") -> DataFrame:
    """Columns: id, parent, node (struct of id + carry), walk (array of node structs), end, on_cycle."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    base = nodes.select(
        F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
        F.struct(F.col(id_col).alias("id"), *[F.col(c) for c in carry]).alias("node"),
    )
    parents = base.select(F.col("id").alias("p_id"), F.col("node").alias("p_node"))
    first = base.join(parents, base["parent"] == parents["p_id"], "left")
    valid = F.col("p_id").isNotNull() & (F.col("parent") != F.col("id"))
    reason = (F.when(F.col("parent").isNull(), "root")
              .when(F.col("parent") == F.col("id"), "self")
              .otherwise("missing"))
    empty = F.array().cast(F.ArrayType(base.schema["node"].dataType))
    state = first.select(
        "id", "parent", "node",
        F.when(valid, F.array(F.col("p_node"))).otherwise(empty).alias("walk"),
        F.when(valid, F.col("p_id")).alias("last"),
        (~valid).alias("done"),
        F.when(~valid, reason).alias("end"),
        F.lit(False).alias("on_cycle"),
    ).checkpoint(eager=True)

    for _ in range(MAX_ROUNDS):
        if state.filter(~F.col("done")).isEmpty():
            return state.drop("last", "done")
        look = state.select(
            F.col("id").alias("l_id"), F.col("walk").alias("l_walk"), F.col("last").alias("l_last"),
            F.col("done").alias("l_done"), F.col("end").alias("l_end"),
        )
        active = state.filter(~F.col("done"))
        ext = active.join(look, active["last"] == look["l_id"])
        combined = F.concat(F.col("walk"), F.col("l_walk"))
        new_walk = F.array_distinct(F.filter(combined, lambda x: x["id"] != F.col("id")))
        cyc = F.size(new_walk) < F.size(combined)
        done = cyc | F.col("l_done")
        updated = ext.select(
            "id", "parent", "node",
            new_walk.alias("walk"),
            F.when(~done, F.col("l_last")).alias("last"),
            done.alias("done"),
            F.when(cyc, F.lit("cycle")).when(F.col("l_done"), F.col("l_end")).alias("end"),
            F.exists(combined, lambda x: x["id"] == F.col("id")).alias("on_cycle"),
        )
        state = state.filter(F.col("done")).unionByName(updated).checkpoint(eager=True)
    raise RuntimeError("hierarchy walk did not finish; depth beyond 2^64 is impossible, check the input")


def root_paths(anc: DataFrame) -> DataFrame:
    """Nodes reachable from a root, with ``path`` = node structs from the root down to the node."""
    reached = anc.filter(F.col("end") == "root")
    return reached.withColumn("path", F.concat(F.reverse(F.col("walk")), F.array(F.col("node"))))


def closure(anc: DataFrame) -> DataFrame:
    """One row per (ancestor, descendant) with the shortest distance (walk position + 1)."""
    return anc.select(
        F.col("id").alias("descendant_id"), F.col("node").alias("descendant"),
        F.posexplode("walk").alias("pos", "ancestor"),
    ).select(
        F.col("ancestor")["id"].alias("ancestor_id"), "descendant_id", "ancestor", "descendant",
        (F.col("pos") + 1).cast("int").alias("distance"),
    )


def connect_by(nodes: DataFrame, start: Column, order_siblings_by: list[str], carry: list[str],
               nocycle: bool = True, id_col: str = "employee_id", parent_col: str = "manager_id") -> DataFrame:
    """Oracle-style CONNECT BY PRIOR id = parent START WITH ``start`` [NOCYCLE], ORDER SIBLINGS BY.

    One row per (start row, node below it) path, with level (start = 1), path (node structs from the
    start down), is_cycle, is_leaf and sibling_order (depth-first visit number from 1).
    """
    keyed = nodes.withColumn("_is_start", F.coalesce(start, F.lit(False)))
    names = list(dict.fromkeys([*carry, *order_siblings_by, "_is_start"]))
    anc = ancestry(keyed, names, id_col, parent_col)
    chain = F.concat(F.array(F.col("node")), F.col("walk"))
    starts = F.filter(F.sequence(F.lit(0), F.size("walk")), lambda k: F.element_at(chain, k + 1)["_is_start"])
    rows = anc.select("id", "parent", "walk", "on_cycle", chain.alias("chain"), F.explode(starts).alias("k"))
    path = F.reverse(F.slice(F.col("chain"), 1, F.col("k") + 1))
    self_loop = F.col("parent") == F.col("id")
    is_cycle = self_loop | (F.col("on_cycle") & (F.col("k") == F.size("walk")))
    rows = rows.select(
        "id", "parent", path.alias("path"), (F.col("k") + 1).cast("int").alias("level"),
        is_cycle.alias("_cycle"),
    )
    if not nocycle and not rows.filter("_cycle").isEmpty():
        raise ValueError("CONNECT BY loop in user data (use nocycle=True)")
    children = nodes.filter(F.col(parent_col).isNotNull()).groupBy(F.col(parent_col).alias("_pid")).agg(
        F.count(F.lit(1)).alias("_children"))
    rows = rows.join(children, rows["id"] == children["_pid"], "left")
    emitted_children = F.coalesce(F.col("_children"), F.lit(0)) - F.when(F.col("_cycle"), 1).otherwise(0)
    rows = rows.withColumn("is_leaf", F.when(emitted_children == 0, 1).otherwise(0)) \
               .withColumn("is_cycle", F.when(F.col("_cycle"), 1).otherwise(0))
    sort_key = F.transform("path", lambda x: F.struct(*[x[c] for c in order_siblings_by], x["id"]))
    rows = rows.withColumn("_sort", sort_key)
    out = with_ordinal(rows, [F.col("_sort")], "sibling_order")
    return out.drop("_sort", "_pid", "_children", "_cycle")
