"""Walking a parent-id column to the top of each chain.

Pointer jumping: every unresolved row holds an ancestor pointer and the number of steps to it; each round
replaces the pointer by the ancestor's own pointer, doubling the distance covered.  A chain of length d
resolves in about log2(d) rounds, each one equi-join, whatever the shape of the tree.  State is
checkpointed every round to keep the plan short.  A round that resolves no row has only cycles left: rows on
them, or leading into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.session import shared_dir, stored


def chain_depth(df: DataFrame, id_col: str, parent_col: str, depth_name: str = "depth",
                top_name: str = "top_id") -> DataFrame:
    """For each row (one per id): the number of parent steps to the top of its chain and the top's id.

    The top is the first row whose parent is NULL or names no row.  Rows on or leading into a cycle get
    NULL for both.
    """
    spark = df.sparkSession
    shared_dir(spark)
    nodes = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = nodes.select(F.col("id").alias("__known"))
    # Null-safe equality makes both sides shuffle, so the children of one huge parent can be split.
    linked = nodes.join(known, F.col("parent").eqNullSafe(F.col("__known")), "left") \
        .select("id", F.when(F.col("__known").isNotNull(), F.col("parent")).alias("anc"))
    state = linked.select(
        "id", "anc",
        F.when(F.col("anc").isNull(), F.lit(0).cast("long")).otherwise(F.lit(1).cast("long")).alias("steps"),
        F.when(F.col("anc").isNull(), F.col("id")).alias("top"),
    ).checkpoint(eager=True)

    unresolved, before = state.filter(F.col("anc").isNotNull()).count(), None
    while unresolved and unresolved != before:
        lookup = state.select(
            F.col("id").alias("__anc_id"), F.col("anc").alias("__anc2"),
            F.col("steps").alias("__steps2"), F.col("top").alias("__top2"),
        )
        moving = state.filter(F.col("anc").isNotNull()).join(lookup, F.col("anc").eqNullSafe(F.col("__anc_id")))
        advanced = moving.select(
            "id",
            F.when(F.col("__top2").isNull(), F.col("__anc2")).alias("anc"),
            (F.col("steps") + F.col("__steps2")).alias("steps"),
            F.col("__top2").alias("top"),
        )
        state = state.filter(F.col("anc").isNull()).unionByName(advanced).checkpoint(eager=True)
        unresolved, before = state.filter(F.col("anc").isNotNull()).count(), unresolved

    return state.select(
        F.col("id").alias(id_col),
        F.when(F.col("anc").isNull(), F.col("steps")).cast("int").alias(depth_name),
        F.when(F.col("anc").isNull(), F.col("top")).alias(top_name),
    )


def descendant_totals(df: DataFrame, id_col: str, parent_col: str, value_col: str) -> DataFrame:
    """For each row (one per id): how many ``descendants`` it has at any depth, how many of them have a value, and the
    ``total`` of these values (NULL if there are none).  The row itself doesn't count.

    Each round adds to every row the totals of the rows whose ancestor pointer names it, then doubles the
    distance of the pointers.  So pairs of ancestor and descendant are never listed, and a chain of length d
    takes about log2(d) rounds.  Rows on a cycle are all below each other: cycles are first contracted to one
    row each, and its totals are shared out afterwards.
    """
    nodes = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), F.col(value_col).alias("value"))
    known = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    own = F.struct(F.lit(1).cast("long").alias("n"), F.count("value").alias("filled"), F.sum("value").alias("sum"))
    rows = stored(nodes.join(known, "parent", "left").groupBy("id").agg(
        F.min(F.when(F.col("known"), F.col("parent"))).alias("parent"), own.alias("own")), "tree-nodes")

    on_cycle = _cycles(rows.select("id", F.col("parent").alias("anc")))
    if on_cycle is None:
        found = _subtree_totals(rows.select("id", F.col("parent").alias("anc"), "own.*"))
        found = rows.join(found, "id").select("id", "own", "n", "filled", "sum")
    else:
        placed = stored(rows.join(on_cycle, "id", "left").withColumn("node", F.coalesce("cycle", "id")), "tree-places")
        above = on_cycle.select(F.col("id").alias("parent"), F.col("cycle").alias("parent_cycle"))
        contracted = placed.join(above, "parent", "left").groupBy("node").agg(
            F.min(F.when(F.col("cycle").isNull(), F.coalesce("parent_cycle", "parent"))).alias("anc"),
            F.sum("own.n").alias("n"), F.sum("own.filled").alias("filled"), F.sum("own.sum").alias("sum"))
        found = placed.join(_subtree_totals(contracted.withColumnRenamed("node", "id")).withColumnRenamed("id", "node"), "node")
    filled = F.col("filled") - F.col("own.filled")
    return found.select(F.col("id").alias(id_col), (F.col("n") - 1).alias("descendants"), filled.alias("with_value"),
                        F.when(filled > 0, F.col("sum") - F.coalesce("own.sum", F.lit(0))).alias("total"))


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """Totals over each node and everything below it, in a forest: ``id, n, filled, sum``."""
    state = stored(nodes.select("id", "anc", "n", "filled", "sum"), "subtree-totals")
    while not state.filter(F.col("anc").isNotNull()).isEmpty():
        added = state.filter(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("id")).agg(
            *[F.sum(c).alias(f"more_{c}") for c in ("n", "filled", "sum")])
        further = state.select(F.col("id").alias("anc"), F.col("anc").alias("further"))
        state = stored(state.join(added, "id", "left").join(further, "anc", "left").select(
            "id", F.col("further").alias("anc"), *[
                F.when(F.col(f"more_{c}").isNull(), F.col(c)).otherwise(F.coalesce(c, F.lit(0)) + F.col(f"more_{c}")).alias(c)
                for c in ("n", "filled", "sum")]), "subtree-totals")
    return state.drop("anc")


def _cycles(pointers: DataFrame) -> DataFrame | None:
    """The nodes on cycles with the smallest id of their ``cycle``, or None if there are no cycles."""
    step = pointers.filter(F.col("anc").isNotNull())
    state, reached = step, None
    while True:
        # Rows that some row still points to: fewer each round until only cycles are left, which point to themselves.
        now = state.agg(F.count_distinct("anc")).first()[0]
        if not now:
            return None
        if now == reached:
            break
        further = state.select(F.col("id").alias("anc"), F.col("anc").alias("further"))
        state, reached = stored(state.join(further, "anc").select("id", F.col("further").alias("anc")), "tree-pointers"), now
    members = state.select(F.col("anc").alias("id")).distinct()
    state = stored(step.join(members, "id", "left_semi").select("id", "anc", F.least("id", "anc").alias("cycle")), "cycles")
    first_step = state.select("id", F.col("anc").alias("next"))
    while True:
        ahead = state.select(F.col("id").alias("next"), F.col("cycle").alias("next_cycle"))
        if first_step.join(state, "id").join(ahead, "next").filter("cycle != next_cycle").isEmpty():
            return state.select("id", "cycle")
        further = state.select(F.col("id").alias("anc"), F.col("anc").alias("further"), F.col("cycle").alias("far_cycle"))
        state = stored(state.join(further, "anc").select(
            "id", F.col("further").alias("anc"), F.least("cycle", "far_cycle").alias("cycle")), "cycles")
