"""Graphs as tables of links: connected components and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    Each pass replaces the edges by edges between labels: every vertex points to the
    smallest vertex it knows, and only edges whose ends still point to different vertices
    go on. Hubs shrink with every pass, and the loop ends when no such edge is left.
    Labels are checkpointed to the shared checkpoint folder to keep lineage short.
    Returns (node, cluster); vertices that only have edges to themselves are left out.
    """
    checkpoint_root(edges.sparkSession)
    open_edges = _between_labels(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))).checkpoint()
    nodes = open_edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("cluster", F.col("node")).checkpoint()
    while not open_edges.isEmpty():
        # Every vertex with a smaller neighbour hooks onto the smallest one: no cycles can arise.
        hooks = open_edges.groupBy(F.col("b").alias("cluster")).agg(F.min("a").alias("to")).checkpoint()
        hooks = _followed(hooks)
        labels = _relabelled(labels, "cluster", hooks).checkpoint()
        open_edges = _between_labels(_relabelled(_relabelled(open_edges, "a", hooks), "b", hooks)).checkpoint()
    return labels


def _between_labels(edges: DataFrame) -> DataFrame:
    """Distinct edges between different vertices, smaller vertex first."""
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _relabelled(rows: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """Replace the vertices of ``column`` by those they hook onto."""
    ends = hooks.select(F.col("cluster").alias("_from"), F.col("to").alias("_to"))
    joined = rows.join(ends, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")


def _followed(hooks: DataFrame) -> DataFrame:
    """Follow each chain of hooks to its end, doubling the steps in every pass."""
    while True:
        onward = hooks.select(F.col("cluster").alias("_at"), F.col("to").alias("_next"))
        joined = hooks.join(onward, F.col("to") == F.col("_at"), "left")
        if joined.where("_next is not null").isEmpty():
            return hooks
        hooks = joined.select("cluster", F.coalesce("_next", "to").alias("to")).checkpoint()


def influence(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """PageRank of every ``node``, summing to 1, each within ``tolerance`` (relative) of the solution.

    ``links`` holds distinct pairs (src, dst) of nodes. Nodes without links of their own give all
    nodes an equal share, which only scales the result, so the passes leave that share out
    and the end divides by the sum. Each pass adds what arrives over walks one link longer. From
    the largest and smallest ratio of two such steps follows how much all later ones
    can add; the passes end when that is known closely enough. Joins are sort-merge joins, since
    broadcasts would send the ranks through the driver in every pass.
    """
    checkpoint_root(nodes.sparkSession)
    shares = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links = links.join(shares.hint("merge"), "src").checkpoint()
    ranks = nodes.select("node", F.lit(1.0).alias("value"), F.lit(1.0).alias("step")).checkpoint()
    while True:
        passed = (links.join(ranks.filter("step > 0").select(F.col("node").alias("src"), "step").hint("merge"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("step")).alias("next")))
        step = F.coalesce("next", F.lit(0.0))
        ranks = ranks.join(passed.hint("merge"), "node", "left").select(
            "node", (F.col("value") + step).alias("value"), step.alias("step"),
            F.when(F.col("step") > 0, step / F.col("step")).alias("ratio")).checkpoint()
        low, high, largest, weight = ranks.agg(F.min("ratio"), F.max("ratio"), F.max("step"), F.max(F.col("step") / F.col("value"))).first()
        if not largest:
            rest = 0.0
            break
        # Later steps add between low / (1 - low) and high / (1 - high) times the last one.
        if high < 1 and weight * (high / (1 - high) - low / (1 - low)) < tolerance / 2:
            rest = (high / (1 - high) + low / (1 - low)) / 2
            break
        # No value is below 1, so steps this small leave every value nearly as it is.
        if largest < tolerance / 4:
            rest = 0.0
            break
    ranks = ranks.select("node", (F.col("value") + F.lit(rest) * F.col("step")).alias("value"))
    return ranks.select("node", (F.col("value") / ranks.agg(F.sum("value")).scalar()).alias("influence"))
