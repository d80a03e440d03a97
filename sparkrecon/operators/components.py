"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.sources.workspace import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of longs. Returns ``node`` and ``root`` for every node that
    is not its own root. Links are turned into stars step by step: each node's larger
    neighbours are linked to its smallest one, then its smaller neighbours likewise, until
    nothing changes. All of it is joins and minima by node, so no component is ever held
    in one place, and the steps grow with the logarithm of a component's width.
    """
    shared_dir(links.sparkSession)  # where checkpoints go
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if tuple(found) == state:
            return edges
        state = tuple(found)
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy(F.col("node").alias("at")).agg(F.least(F.min("root"), F.col("at")).alias("low"))
        large = (
            both.where("root > node")
            .join(lowest, F.col("node") == F.col("at"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        lowest = large.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("low"))
        small = large.join(lowest, F.col("node") == F.col("at")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = small.where("node != root").union(lowest.select("at", "low")).distinct().checkpoint()
