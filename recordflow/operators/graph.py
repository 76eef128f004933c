"""Connected components of a bipartite link table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.join import tasks_for
from recordflow.session import checkpoint_root

MAX_ITERATIONS = 200


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, computing it once.

    It is kept in memory (spilling to disk) only until the checkpoint is
    written, which else would compute it again.
    """
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = held.checkpoint()
    held.unpersist()
    return written


def linked_groups(nodes: DataFrame, links: DataFrame, node: str, via: str) -> DataFrame:
    """Group ``node`` values that are connected through shared ``via`` values.

    ``links`` holds (node, via) pairs: two nodes that share a ``via`` value are
    linked, and groups are the connected components of that relation. Pairs
    of nodes are never materialised, so a ``via`` value shared by many nodes
    costs one aggregate row rather than all their pairs.

    Returns (node, group) where group is the smallest node of its component
    in byte order; nodes without links form their own group.

    Only ``via`` values shared by two or more nodes take part. In each round
    every node picks the first of its neighbours and itself, in an order that
    is drawn anew, and is merged into it. At least a quarter of the nodes is
    expected to go each time, and links inside a merged node go with them, so
    all rounds together move little more than the first. Every round is
    checkpointed, so lineage stays one round deep.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    edges = materialize(_shared(links.select(F.col(node).alias("n"), F.col(via).alias("v")).where("n IS NOT NULL").distinct()))
    merged: list[DataFrame] = []
    rows = edges.count()
    most = tasks_for(spark, rows)
    while rows:
        if len(merged) == MAX_ITERATIONS:
            raise RuntimeError(f"components did not converge in {MAX_ITERATIONS} rounds")
        # Links only get fewer. Each task that shuffles writes files of its own, so no more tasks than they need.
        tasks = tasks_for(spark, rows)
        edges = edges.coalesce(tasks)
        order = F.struct(F.xxhash64("n", F.lit(len(merged))).alias("place"), "n")
        firsts = edges.groupBy("v").agg(F.min(order).alias("first"))
        nearest = edges.join(firsts, "v").select("n", "first").coalesce(tasks).groupBy("n").agg(F.min("first").alias("first"))
        picked = materialize(nearest.select("n", F.col("first.n").alias("into")).coalesce(tasks))
        merged.append(picked)
        moved = edges.join(picked, "n").select(F.col("into").alias("n"), "v").coalesce(tasks).distinct()
        edges = materialize(_shared(moved.coalesce(tasks)).coalesce(tasks))
        rows = edges.count()
    everyone = nodes.select(F.col(node).alias("n")).distinct()
    if not merged:
        return everyone.select(F.col("n").alias(node), F.col("n").alias("group"))
    # Follow the merges from the last round back to the first.
    ends = merged.pop()
    while merged:
        later = ends.select(F.col("n").alias("into"), F.col("into").alias("end"))
        ends = merged.pop().join(later, "into", "left").select("n", F.coalesce("end", "into").alias("into")).coalesce(most)
    ends = materialize(ends)
    smallest = ends.groupBy("into").agg(F.min("n").alias("group"))
    labels = ends.join(smallest, "into").select("n", "group")
    return everyone.join(labels, "n", "left").select(F.col("n").alias(node), F.coalesce("group", "n").alias("group"))


def _shared(edges: DataFrame) -> DataFrame:
    """The distinct (n, v) pairs whose v has several nodes; others link nothing."""
    shared = edges.groupBy("v").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1").select("v")
    return edges.join(shared, "v", "left_semi")
