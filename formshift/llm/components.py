"""Connected components of a graph given as a table of links.

Two steps alternate until only stars are left: every node hands its larger
neighbours to its smallest one, then its smaller neighbours.  Each component
ends as a star around its smallest node, after about as many rounds as the
logarithm of its size.  No node's links are ever gathered: a node only needs
the minimum of its neighbours, which is aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formshift.llm.tables import keep


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionByName(turned) if both_ways else links
    # Written before the join: both sides are then plain scans, whose most linked nodes Spark can split.
    smallest = keep(near.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least")), "smallest-neighbours")
    met = near.join(smallest, F.col("a") == F.col("of"))
    if both_ways:
        return met.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    own = smallest.select(F.col("of").alias("a"), F.col("least").alias("b"))
    return met.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)


def _are_stars(links: DataFrame) -> bool:
    """Whether every node of ``links`` (a > b) has one smaller neighbour at most, which itself has none."""
    ends = links.select("a", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        links.select(F.col("b").alias("a"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    nodes = ends.groupBy("a").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.where("smaller > 1 OR smaller = 1 AND larger = 1").agg(F.count(F.lit(1))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b), the component being its smallest node."""
    here = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a != b").distinct(), "links")
    while not _are_stars(here):
        # Handing links over makes no new ones, so repeats are dropped once a round.
        here = keep(_to_smallest(_to_smallest(here, True), False).distinct(), "links")
    stars = here.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def merge_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (node, component) after ``links`` (a, b) between components, or nodes that had none, are added."""
    merged = components(links)
    heads = found.where("node = component").select("node")
    return (found.join(merged.select(F.col("node").alias("of"), F.col("component").alias("now")),
                       F.col("component") == F.col("of"), "left")
            .select("node", F.coalesce("now", "component").alias("component"))
            .unionByName(merged.join(heads, "node", "left_anti")))
