"""Reference graphs of dictionary tables: generation order, cycles, linked
groups and ancestors.

Each algorithm is an iterative DataFrame computation (joins and aggregations
per round) that runs until nothing changes; the number of rounds is the
depth of the longest reference chain, not the number of tables. After every
round the state is written as a table under the shared checkpoint folder
and read back, so each round plans from plain scans, the lineage stays short
and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import materialize

NODE = ["dictionary", "table_key"]


def reference_edges(specs: DataFrame) -> DataFrame:
    """Distinct edges (dictionary, table_key -> parent) with a flag telling
    whether the parent is a table of the same dictionary."""
    e = (specs.select(*NODE, F.explode("full_columns").alias("c"))
         .select(*NODE, F.col("c.ref_table").alias("parent")).filter(F.col("parent").isNotNull()).distinct())
    nodes = specs.select("dictionary", F.col("table_key").alias("parent")).withColumn("known", F.lit(True))
    return e.join(nodes, ["dictionary", "parent"], "left").withColumn("known", F.coalesce("known", F.lit(False)))


def generation_order(specs: DataFrame) -> DataFrame:
    """Reference depth of each table (parents first); null when a parent is
    missing, on a cycle, or itself unresolvable."""
    edges = reference_edges(specs).filter(F.col("parent") != F.col("table_key"))
    nodes = specs.select(*NODE)
    parents = edges.groupBy(*NODE).agg(F.count("*").alias("parents"), F.bool_and("known").alias("all_known"))
    base = nodes.join(parents, NODE, "left").select(
        *NODE, F.coalesce("parents", F.lit(0)).alias("parents"), F.coalesce("all_known", F.lit(True)).alias("all_known"))
    levels = base.filter(F.col("parents") == 0).select(*NODE, F.lit(0).alias("level"))
    pending = base.filter((F.col("parents") > 0) & F.col("all_known")).select(*NODE, "parents")
    known_edges = edges.filter("known").select(*NODE, "parent")
    while True:
        lv = levels.select("dictionary", F.col("table_key").alias("parent"), F.col("level").alias("plevel"))
        ready = (pending.join(known_edges, NODE).join(lv, ["dictionary", "parent"])
                 .groupBy(*NODE).agg(F.count("*").alias("__done"), F.max("plevel").alias("__max"),
                                     F.first("parents").alias("parents"))
                 .filter(F.col("__done") == F.col("parents"))
                 .select(*NODE, (F.col("__max") + 1).alias("level")))
        new = materialize(ready.join(levels.select(*NODE), NODE, "left_anti"), "graph-round")
        if new.isEmpty():
            break
        levels = materialize(levels.unionByName(new), "graph-round")
        pending = materialize(pending.join(new.select(*NODE), NODE, "left_anti"), "graph-round")
    return base.join(levels, NODE, "left").select(*NODE, F.col("parents").cast("int"), F.col("level").cast("int"))


def reference_closure(specs: DataFrame) -> DataFrame:
    """Every ancestor reachable through one or more references, with the
    shortest distance (breadth-first, one round per distance)."""
    e = reference_edges(specs).filter("known").select(*NODE, "parent")
    closure = e.select(*NODE, F.col("parent").alias("ancestor"), F.lit(1).alias("distance"))
    frontier = closure
    step = e.select("dictionary", F.col("table_key").alias("ancestor"), F.col("parent").alias("next"))
    while True:
        nxt = (frontier.join(step, ["dictionary", "ancestor"])
               .select(*NODE, F.col("next").alias("ancestor"), (F.col("distance") + 1).alias("distance"))
               .dropDuplicates([*NODE, "ancestor"]))
        new = materialize(nxt.join(closure.select(*NODE, "ancestor"), [*NODE, "ancestor"], "left_anti"), "graph-round")
        if new.isEmpty():
            break
        closure = materialize(closure.unionByName(new), "graph-round")
        frontier = new
    return closure.select(*NODE, "ancestor", F.col("distance").cast("int"))


def reference_cycles(specs: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Tables on a directed cycle of two or more tables, labelled by the
    smallest table of their strongly connected component.

    Two tables share a component exactly when each is an ancestor of the
    other, so the component comes from the closure by one self-join."""
    c = (reference_closure(specs) if closure is None else closure).filter(F.col("table_key") != F.col("ancestor"))
    back = c.select("dictionary", F.col("ancestor").alias("table_key"), F.col("table_key").alias("ancestor"))
    mutual = c.select(*NODE, "ancestor").join(back, [*NODE, "ancestor"])
    return mutual.groupBy(*NODE).agg(
        F.least(F.min("ancestor"), F.min("table_key")).alias("cycle_id"),
        (F.count("*") + 1).cast("int").alias("size"))


def table_groups(specs: DataFrame) -> DataFrame:
    """Connected components of the undirected reference graph, labelled by
    their smallest table (minimum-label propagation)."""
    e = reference_edges(specs).filter("known").filter(F.col("parent") != F.col("table_key")).select(*NODE, "parent")
    und = e.unionByName(e.select("dictionary", F.col("parent").alias("table_key"), F.col("table_key").alias("parent"))).distinct()
    labels = specs.select(*NODE, F.col("table_key").alias("group_id"))
    while True:
        nb = (und.join(labels.select("dictionary", F.col("table_key").alias("parent"), F.col("group_id").alias("nl")),
                       ["dictionary", "parent"])
              .groupBy(*NODE).agg(F.min("nl").alias("nl")))
        upd = labels.join(nb, NODE, "left").select(*NODE, F.least("group_id", F.coalesce("nl", "group_id")).alias("new"),
                                                   "group_id")
        upd = materialize(upd, "graph-round")
        if upd.filter(F.col("new") < F.col("group_id")).isEmpty():
            break
        labels = materialize(upd.select(*NODE, F.col("new").alias("group_id")), "graph-round")
    sizes = labels.groupBy("dictionary", "group_id").agg(F.count("*").cast("int").alias("group_size"))
    return labels.join(sizes, ["dictionary", "group_id"]).select(*NODE, "group_id", "group_size")
