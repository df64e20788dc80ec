"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Returns node, component.  Edges move to ever smaller neighbours (alternating
    large and small stars) until every component is one star, which takes a
    number of rounds logarithmic in the longest path.  Each round works on rows
    of one edge each, pre-aggregated per node, and is written to the checkpoint
    folder, so a lost executor costs no earlier round.  Loops, repeated edges and
    nulls are ignored; an empty graph gives no rows.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a > b").distinct().checkpoint())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(low, "a")
        small = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(joined.select("a", F.col("m").alias("b"))).filter("a > b").distinct())
        small = small.checkpoint()
        # One star per component: no node is both a centre and a point, and every point has one centre.
        roles = (small.select(F.col("a").alias("node"), F.lit(1).alias("centres"), F.lit(0).alias("points"))
                 .unionByName(small.select(F.col("b").alias("node"), F.lit(0).alias("centres"), F.lit(1).alias("points"))))
        if (roles.groupBy("node").agg(F.sum("centres").alias("centres"), F.max("points").alias("points"))
                .filter("centres + points > 1 and centres > 0").isEmpty()):
            break
        edges = small
    return small.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        small.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``labels`` (node, component) of a graph after ``edges`` (a, b) have been added.

    Only the components that the edges touch are worked on, each as one node.  Nodes
    without a label are components of their own, and get one if an edge links them.
    """
    ends = edges.select("a", "b")
    for end in ("a", "b"):
        known = labels.select(F.col("node").alias(end), F.col("component").alias("_component"))
        ends = ends.join(known, end, "left").withColumn(end, F.coalesce("_component", end)).drop("_component")
    ends = ends.filter("a != b").distinct().checkpoint()
    if ends.isEmpty():
        return labels
    merged = connected_components(ends).select(F.col("node").alias("_node"), F.col("component").alias("_component"))
    return (labels.join(merged, F.col("component") == F.col("_node"), "full")
            .select(F.coalesce("node", "_node").alias("node"), F.coalesce("_component", "component").alias("component")).checkpoint())
