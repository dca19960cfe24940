"""Connected components of a large graph of 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node of ``edges``.

    ``edges`` has ``a`` and ``b``.  Each round links every larger neighbour to the
    smallest one, then every node and its smaller neighbours to the smallest, until
    nothing changes.  A round's links are written to the shared checkpoint folder,
    so a lost executor repeats one round at most.  Only a count and a checksum of the
    links come to the driver.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()
        state = seen
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        linked = links.join(least, "a")
        links = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a != b").distinct().checkpoint()
