"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (columns a, b: bigint); root is the least node.

    Alternates two steps that keep components intact: every node hands its larger
    neighbours to the least node it knows (large star), then its smaller ones
    (small star). The edges become one star per component after a number of
    rounds that grows with the logarithm of the graph. Self-loops and repeated
    edges are allowed; nodes that have only a self-loop are returned as well.
    """
    # Every edge points from the larger node to the smaller one.
    links = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    nodes = links
    links = links.where("u <> v")
    mark = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*")
            .where("u <> v")
            .distinct()
        )
        links = written(small, "stars")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            break
        mark = now
    alone = nodes.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return alone.join(links.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("root")
    )
