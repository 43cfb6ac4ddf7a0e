"""Parent/child hierarchies held as an id and a parent-id column.

Manager pairs and reporting lines are one self join.  Chains to the top are
walked by pointer doubling: each round joins the table with itself and every
row jumps to its pointer's pointer, so a hierarchy of depth d needs about
log2(d) rounds of distributed joins, never a driver-side loop over rows.
Sums over whole subtrees climb the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import full_name
from quarry.sources.scratch import saved, work_root


def manager_pairs(
    df: DataFrame, key: str, parent: str, first: str, last: str
) -> DataFrame:
    """Each row with its parent's full name; rows whose parent is NULL or
    unknown drop out."""
    e = df.select(key, parent, full_name(first, last).alias("employee")).alias("e")
    m = df.select(F.col(key).alias("_mid"), full_name(first, last).alias("manager")).alias("m")
    return e.join(m, F.col(f"e.{parent}") == F.col("m._mid"), "inner").select(
        F.col(f"e.{key}").alias(key),
        "employee",
        F.col(f"e.{parent}").alias("manager_id"),
        "manager",
    )


def reporting_lines(
    df: DataFrame,
    key: str,
    parent: str,
    first: str,
    last: str,
    root_id: int,
    suffix: str,
) -> DataFrame:
    """Every row with its parent's full name, NULL when there is none; the
    row ``root_id`` is labelled with its own name followed by ``suffix``."""
    e = df.select(key, parent, full_name(first, last).alias("employee")).alias("e")
    m = df.select(F.col(key).alias("_mid"), full_name(first, last).alias("_mname")).alias("m")
    joined = e.join(m, F.col(f"e.{parent}") == F.col("m._mid"), "left")
    manager = F.when(
        F.col(f"e.{key}") == F.lit(root_id), F.concat(F.col("employee"), F.lit(suffix))
    ).otherwise(F.col("_mname"))
    return joined.select(F.col(f"e.{key}").alias(key), "employee", manager.alias("manager"))


def _rounds(n: int) -> int:
    """Doubling rounds that cover any chain among ``n`` rows."""
    return max(1, math.ceil(math.log2(n + 1)) + 1)


def _double(links: DataFrame) -> DataFrame:
    """Pointer doubling over (id, pid, root) rows, where pid is the known
    parent (NULL at the end of a chain) and root tells whether such an end
    is a real root.  Returns (id, anc, d, top, top_is_root): anc is NULL for
    rows whose walk finished, with d steps to ``top``; rows caught in a
    cycle keep a non-NULL anc."""
    state = links.select(
        "id",
        F.col("pid").alias("anc"),
        F.when(F.col("pid").isNotNull(), 1).otherwise(0).alias("d"),
        F.when(F.col("pid").isNull(), F.col("id")).alias("top"),
        F.when(F.col("pid").isNull(), F.col("root")).alias("top_is_root"),
    ).checkpoint(eager=True)
    for _ in range(_rounds(state.count())):
        if state.where(F.col("anc").isNotNull()).isEmpty():
            break
        s, t = state.alias("s"), state.alias("t")
        moving = F.col("s.anc").isNotNull()
        state = (
            s.join(t, F.col("s.anc") == F.col("t.id"), "left")
            .select(
                F.col("s.id").alias("id"),
                F.when(moving, F.col("t.anc")).alias("anc"),
                F.when(moving, F.col("s.d") + F.col("t.d")).otherwise(F.col("s.d")).alias("d"),
                F.when(moving, F.col("t.top")).otherwise(F.col("s.top")).alias("top"),
                F.when(moving, F.col("t.top_is_root")).otherwise(F.col("s.top_is_root")).alias("top_is_root"),
            )
            .checkpoint(eager=True)
        )
    return state


def _cycle_labels(cycle_links: DataFrame) -> DataFrame:
    """(id, m): the smallest id of the cycle each cycle row lies on, from
    (id, pid) rows that all lie on cycles, found by min-doubling."""
    lab = cycle_links.select(
        "id", F.col("pid").alias("jump"), F.least("id", "pid").alias("m")
    ).checkpoint(eager=True)
    for _ in range(_rounds(lab.count())):
        s, t = lab.alias("s"), lab.alias("t")
        lab = (
            s.join(t, F.col("s.jump") == F.col("t.id"))
            .select(
                F.col("s.id").alias("id"),
                F.col("t.jump").alias("jump"),
                F.least(F.col("s.m"), F.col("t.m")).alias("m"),
            )
            .checkpoint(eager=True)
        )
    return lab.select("id", "m")


def _cycle_lengths(cycle_links: DataFrame) -> DataFrame:
    """(id, c): the length of the cycle each cycle row lies on."""
    lab = _cycle_labels(cycle_links)
    sizes = lab.groupBy("m").agg(F.count(F.lit(1)).alias("c"))
    return lab.join(sizes, "m").select("id", "c")


def _links(df: DataFrame, key: str, parent: str) -> DataFrame:
    """(id, pid, root): each row's known parent, and whether it names none."""
    nodes = df.select(F.col(key).alias("id"), F.col(parent).alias("raw_parent"))
    ids = nodes.select(F.col("id").alias("pid"))
    return nodes.join(ids, F.col("raw_parent") == F.col("pid"), "left").select(
        "id", "pid", F.col("raw_parent").isNull().alias("root")
    )


def chains_to_top(df: DataFrame, key: str, parent: str) -> DataFrame:
    """Walk every row's chain of parents to the top.

    Returns key, depth (steps taken), top_id (last row reached) and
    reaches_root (the walk ended at a row whose parent is NULL rather than
    at a parent id that matches no row).  A walk that runs into a cycle
    stops when it reaches a row it has already visited: that row is the
    top, the steps include the one back onto it, and the root is not
    reached.
    """
    spark = df.sparkSession
    work_root(spark)  # make sure a checkpoint folder exists for lineage cuts
    links = _links(df, key, parent)
    state = _double(links)
    finished = state.where(F.col("anc").isNull()).select(
        F.col("id").alias(key),
        F.col("d").cast("int").alias("depth"),
        F.col("top").alias("top_id"),
        F.coalesce(F.col("top_is_root"), F.lit(False)).alias("reaches_root"),
    )
    stuck = state.where(F.col("anc").isNotNull()).select("id", "anc")
    if stuck.isEmpty():
        return finished
    # After enough doubling rounds every stuck pointer lies on a cycle, and
    # the pointers cover every cycle row.
    on_cycle = stuck.select(F.col("anc").alias("id")).distinct().withColumn("cyc", F.lit(True))
    parents = links.select("id", "pid")
    lengths = _cycle_lengths(on_cycle.join(parents, "id").select("id", "pid"))
    tails = (
        stuck.select("id")
        .join(parents, "id")
        .join(on_cycle, "id", "left")
        .select(
            "id",
            F.when(F.col("cyc").isNull(), F.col("pid")).alias("pid"),
            F.lit(False).alias("root"),
        )
    )
    walked = _double(tails).select("id", F.col("d").alias("tail"), F.col("top").alias("entry"))
    looped = walked.join(lengths.withColumnRenamed("id", "entry"), "entry").select(
        F.col("id").alias(key),
        (F.col("tail") + F.col("c")).cast("int").alias("depth"),
        F.col("entry").alias("top_id"),
        F.lit(False).alias("reaches_root"),
    )
    return finished.unionByName(looped)


def subtree_sums(df: DataFrame, key: str, parent: str, values: Sequence[str]) -> DataFrame:
    """Each row's ``key`` with every column of ``values`` summed over the row
    and all rows below it, at any depth.

    Rows whose parents form a cycle are all below each other, so they share
    one sum, in which each counts once.  In round k a row knows the sum over
    fewer than 2**k levels and hands it to the row 2**k levels up, so no pairs
    of ancestor and descendant are ever built, and rows under one parent are
    added up before they are moved.  NULLs count as 0.
    """
    work_root(df.sparkSession)  # make sure a checkpoint folder exists for lineage cuts
    links = _links(df, key, parent).select("id", "pid", F.lit(False).alias("root"))
    stuck = _double(links).where(F.col("anc").isNotNull())
    on_cycle = stuck.select(F.col("anc").alias("id")).distinct()
    cycles = _cycle_labels(on_cycle.join(links, "id").select("id", "pid"))

    # a cycle becomes one node without a parent, named after its smallest id
    types = {v: df.schema[v].dataType for v in values}
    own = [F.coalesce(v, F.lit(0)).cast(types[v]).alias(v) for v in values]
    nodes = df.select(F.col(key).alias("id"), *own).join(links.select("id", "pid"), "id")
    nodes = nodes.join(cycles, "id", "left").join(cycles.toDF("pid", "pm"), "pid", "left")
    above = F.when(F.col("m").isNull(), F.coalesce("pm", "pid"))
    nodes = saved(nodes.select("id", F.coalesce("m", "id").alias("node"), above.alias("anc"), *values), "tree-nodes")

    total = [F.sum(v).cast(types[v]).alias(v) for v in values]
    # stored, as a checkpoint keeps what is known of its columns, which doubles each round
    state = saved(nodes.groupBy("node").agg(F.max("anc").alias("anc"), *total), "tree-sums")
    while not state.where(F.col("anc").isNotNull()).isEmpty():
        handed = state.where(F.col("anc").isNotNull()).groupBy("anc").agg(*total)
        handed = handed.select(F.col("anc").alias("node"), *[F.col(v).alias(f"_{v}") for v in values])
        jumps = state.select(F.col("node").alias("anc"), F.col("anc").alias("_next"))
        state = state.join(handed, "node", "left").join(jumps, "anc", "left").select(
            "node",
            F.col("_next").alias("anc"),
            *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).cast(types[v]).alias(v) for v in values],
        )
        state = saved(state, "tree-sums")
    return nodes.select(F.col("id").alias(key), "node").join(state, "node").select(key, *values)
