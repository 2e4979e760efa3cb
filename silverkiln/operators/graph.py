"""Iterative graph operators as DataFrame loops.

Both run a bounded number of distributed rounds; every round cuts the plan's
lineage with `checkpoint()` in the session's checkpoint folder, so a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverkiln.config import PLACEHOLDER_ID
from silverkiln.session import ensure_checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, without self loops or repeats."""
    return (edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    # Every node u links each larger neighbour to the smallest node of N(u) + u.
    low = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    return (e.join(low, e["lo"] == low["u"], "left")
            .select("hi", F.coalesce(F.least("m", "lo"), "lo").alias("lo")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    # Every node u links itself and its smaller neighbours to the smallest of them.
    low = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    j = e.join(low, e["hi"] == low["u"])
    return (j.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(j.select(F.col("hi"), F.col("m").alias("lo")))
            .where(F.col("hi") != F.col("lo")).distinct())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Connected components of an undirected graph given as columns (a, b).

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the edge
    set stops changing; it then forms stars around each component's smallest
    node. Each round is a grouping and a join on node ids, so no component is
    ever gathered in one task. Output: node, component (smallest node).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        diff = (nxt.withColumn("_n", F.lit(True))
                .join(e.withColumn("_e", F.lit(True)), ["hi", "lo"], "full_outer")
                .where(F.col("_n").isNull() | F.col("_e").isNull()))
        e = nxt
        if diff.limit(1).count() == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    leaves = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return leaves.unionByName(roots).distinct()


def reupload_clusters(records: DataFrame) -> DataFrame:
    """Files linked by shared real record ids, grouped transitively.

    Each shared id links its files to the smallest of them (a star, never all
    pairs). Output: key, cluster_id (smallest key), cluster_size (>= 2).
    """
    ids = records.where(F.col("record_id").isNotNull() & (F.col("record_id") != PLACEHOLDER_ID))
    pairs = ids.select("record_id", "key").distinct()
    centre = pairs.groupBy("record_id").agg(F.min("key").alias("centre"))
    edges = (pairs.join(centre, "record_id").where(F.col("key") != F.col("centre"))
             .select(F.col("key").alias("a"), F.col("centre").alias("b")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("key"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


def replacement_chains(devices: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow each device's replaces_device_id links back to the original.

    Pointer jumping: every round each open chain jumps to where its target's
    chain currently points, doubling the distance covered, so a chain of
    length L closes in about log2(L) rounds. A chain longer than the registry
    has revisited a device. Output: device_id, root_device_id, chain_length,
    broken.
    """
    spark = devices.sparkSession
    ensure_checkpoint_dir(spark)
    n = devices.count()
    ids = devices.select(F.col("device_id").alias("target"), F.lit(True).alias("known"))
    base = devices.select("device_id", F.col("replaces_device_id").alias("target")).join(
        ids, "target", "left")
    no_link = F.col("target").isNull()
    dangling = F.col("target").isNotNull() & F.col("known").isNull()
    state = base.select(
        "device_id",
        F.when(no_link | dangling, F.lit(True)).otherwise(F.lit(False)).alias("done"),
        F.when(no_link | dangling, F.col("device_id")).alias("root"),
        F.when(no_link | dangling, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("steps"),
        dangling.alias("broken"),
        F.when(~(no_link | dangling), F.col("target")).alias("at"),
    ).checkpoint()
    for _ in range(max_rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        other = state.select(*[F.col(c).alias("o_" + c) for c in state.columns])
        j = state.join(other, state["at"] == other["o_device_id"], "left")
        open_ = ~F.col("done")
        reach = open_ & F.col("o_done")
        steps = F.when(open_, F.col("steps") + F.col("o_steps")).otherwise(F.col("steps"))
        cycle = open_ & ~F.col("o_done") & (steps >= n)
        state = j.select(
            "device_id",
            (F.col("done") | reach | cycle).alias("done"),
            F.when(reach, F.col("o_root")).when(cycle, F.lit(None)).otherwise(F.col("root"))
            .alias("root"),
            F.when(cycle, F.lit(None)).otherwise(steps).cast("bigint").alias("steps"),
            F.when(reach, F.col("o_broken")).when(cycle, F.lit(True)).otherwise(F.col("broken"))
            .alias("broken"),
            F.when(open_ & ~F.col("o_done") & ~cycle, F.col("o_at")).alias("at"),
        ).checkpoint()
    else:
        raise RuntimeError("replacement chains did not converge")
    return state.select("device_id", F.col("root").alias("root_device_id"),
                        F.col("steps").cast("int").alias("chain_length"), "broken")
