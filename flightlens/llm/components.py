"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links (a, b).

    In each round every node moves to the neighbour, or itself, that comes first in a random order,
    and links inside a node vanish. About half the nodes or more vanish per round whatever the shape
    of the graph, long chains and stars included. Nodes without links are not listed.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    rest = links
    while not rest.isEmpty():
        both = rest.select("a", "b").unionAll(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = (
            both.groupBy("a")
            .agg(F.min(order("b")).alias("least"))
            .select(F.col("a").alias("old"), F.least(order("a"), "least")["id"].alias("new"))
        )
        moves = stored(moves, "moves")
        nodes = nodes.join(moves, nodes["root"] == moves["old"], "left").select("node", F.coalesce("new", "root").alias("root"))
        rest = stored(
            rest.join(moves.select(F.col("old").alias("a"), F.col("new").alias("x")), "a")
            .join(moves.select(F.col("old").alias("b"), F.col("new").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
    least = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return nodes.join(least, "root").select("node", "component")
