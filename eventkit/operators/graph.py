"""Iterative label propagation over an edge list (connected groups).

Each round joins the current labels to the undirected edges and keeps the
smallest label seen per vertex; after k rounds a vertex holds the smallest id
within k edges.  The loop stops early when a round changes nothing.  Each
round's labels are checkpointed to the shared checkpoint folder so the plan
does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.session import checkpoint_root


def propagate_min_label(edges: DataFrame, src: str, dst: str, max_rounds: int = 10) -> DataFrame:
    """One row per vertex: ``vertex`` and ``label``, the smallest vertex id within
    ``max_rounds`` hops.  Repeated edges and self-loops change nothing."""
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    undirected = (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where(F.col("a") != F.col("b")).distinct().checkpoint())
    labels = (pairs.select(F.col("a").alias("vertex")).unionByName(
        pairs.select(F.col("b").alias("vertex"))).distinct()
        .withColumn("label", F.col("vertex")).checkpoint())
    for _ in range(max_rounds):
        offered = (undirected.join(labels, undirected["a"] == labels["vertex"])
                   .groupBy(F.col("b").alias("vertex")).agg(F.min("label").alias("offer")))
        nxt = (labels.join(offered, "vertex", "left")
               .select("vertex", F.least("label", F.coalesce("offer", "label")).alias("label"),
                       (F.col("offer") < F.col("label")).alias("_changed")))
        nxt = nxt.checkpoint()
        changed = nxt.where(F.col("_changed")).limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            break
    return labels
