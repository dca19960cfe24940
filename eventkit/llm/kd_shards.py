"""Shards of nearly equal bytes by splitting documents along their metadata.

The documents are points with a weight in bytes.  A node of the tree is split at a
weighted quantile of its widest dimension until each leaf holds the target size.  A
split point comes from counts of bytes in a fixed number of bins, refined bin by bin, so
the driver sees a few thousand sums for a node and never the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkit.session import checkpoint_root

SHARDS = 24
BINS = 1024
REFINEMENTS = 3
RANGE = BINS**REFINEMENTS
LARGE_GROUP = 0.05
"""Copies of one text that hold more than this share of a shard's target get their shard first."""
BUCKET_ROWS = 100_000


class _Node:
    """A part of the points that will become ``leaves`` leaves, the first of them numbered ``first``."""

    def __init__(self, first: int, leaves: int):
        self.first, self.leaves = first, leaves
        self.dim: str | None = None
        self.cut, self.halves = 0, ()

    def expression(self) -> Column:
        if not self.halves:
            return F.lit(self.first)
        low, high = self.halves
        return F.when(F.col(self.dim) < self.cut, low.expression()).otherwise(high.expression())

    def split(self) -> list[_Node]:
        half = self.leaves // 2
        self.halves = (_Node(self.first, half), _Node(self.first + half, self.leaves - half))
        return [n for n in self.halves if n.leaves > 1]


def _of_node(values: dict[int, int]) -> Column:
    """The value of each row's node."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("node"))


def place_groups(sizes: dict[int, int], rooms: list[float]) -> dict[int, int]:
    """Leaf of each group that fits into one, largest first where there is most room; reduces ``rooms``."""
    placed = {}
    for key in sorted(sizes, key=lambda k: (-sizes[k], k)):
        leaf = max(range(len(rooms)), key=rooms.__getitem__)
        if sizes[key] <= rooms[leaf]:
            placed[key] = leaf
            rooms[leaf] -= sizes[key]
    return placed


def split_tree(points: DataFrame, dims: list[str], rooms: list[float]) -> Column:
    """Leaf number of a point: a tree over ``dims``, integers below ``RANGE``, with sums of ``weight`` in proportion to ``rooms``."""
    leaves = len(rooms)
    root = _Node(0, leaves)
    level = [root] if leaves > 1 else []
    while level:
        nodes = {n.first: n for n in level}
        rows = points.withColumn("node", root.expression()).where(F.col("node").isin(list(nodes)))
        spread = rows.groupBy("node").agg(F.sum("weight").alias("total"), *[(F.max(d) - F.min(d)).alias(d) for d in dims]).collect()
        rest, last = {}, {}
        for row in spread:
            n = nodes[row.node]
            n.dim = max(dims, key=lambda d: row[d])
            low, both = (sum(rooms[n.first : n.first + k]) for k in (n.leaves // 2, n.leaves))
            rest[n.first] = row.total * (low / both if both > 0 else 0.5)
        rows = rows.withColumn("value", F.element_at(F.array(*dims), _of_node({k: dims.index(n.dim or dims[0]) + 1 for k, n in nodes.items()})))
        width = RANGE
        for _ in range(REFINEMENTS):
            width //= BINS
            placed = rows.withColumn("bin", F.floor((F.col("value") - _of_node({k: n.cut for k, n in nodes.items()})) / width))
            sums = placed.where(F.col("bin").between(0, BINS - 1)).groupBy("node", "bin").agg(F.sum("weight").alias("weight")).collect()
            for k in rest:
                bins = sorted((r.bin, r.weight) for r in sums if r.node == k)
                for at, last[k] in bins:
                    if last[k] >= rest[k] or at == bins[-1][0]:
                        nodes[k].cut += at * width
                        break
                    rest[k] -= last[k]
        for k in rest:
            nodes[k].cut += int(2 * rest[k] > last[k])  # points at the cut go where they fit better
        for n in level:
            n.dim = n.dim or dims[0]
        level = [half for n in level for half in n.split()]
    return root.expression()


def _dimension(value: Column, tie: Column) -> Column:
    """``value``, from 0 to 1, with points of equal value in the order of ``tie``."""
    return (F.least(F.floor(value * BINS), F.lit(BINS - 1)) * BINS**2 + F.pmod(tie, F.lit(BINS**2))).cast("bigint")


def _hashed(*columns) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BINS)) / BINS


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each row.

    ``size`` is the UTF-8 length of ``text`` and 8 more; the shards' sums of it are nearly
    equal.  Equal texts share a shard; large groups of them get theirs first, and the other rows
    are balanced around them.  Only copies that fit into no shard together are spread.  ``slot`` numbers a shard's rows
    from 0.  Null texts count as empty, and a null or missing ``lang`` as a value of its own.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        _hashed(lang).alias("lang"),
        F.rand(seed=5).alias("any"),
    ).checkpoint()
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("held"))
    # fewer than shards / LARGE_GROUP of them, as their sizes add up to the total at most
    large = {r.text_key: r.held for r in groups.where(F.col("held") > LARGE_GROUP * (total or 0) / shards).collect()}
    rooms = [(total or 0) / shards] * shards
    fixed = place_groups(large, rooms)
    large = spark.createDataFrame([(k, fixed.get(k), k not in fixed) for k in large], "text_key bigint, fixed int, spread boolean")
    points = rows.join(F.broadcast(large), "text_key", "left").withColumn("weight", F.col("size"))
    tie = F.when(F.col("spread"), F.floor(F.col("any") * BINS**2)).otherwise(F.shiftright("text_key", 20))
    points = points.select("*", *[_dimension(v, tie).alias(f"by_{k}") for k, v in (("lang", F.col("lang")), ("length", F.log2("size") / 40))]).checkpoint()
    tree = split_tree(points.where("fixed IS NULL"), ["by_lang", "by_length"], rooms)
    placed = points.withColumn("shard", F.coalesce("fixed", tree.cast("int")))
    return _with_slots(placed.select("doc_id", "size", "text_crc32", "any", "shard"), count)


def _with_slots(placed: DataFrame, count: int) -> DataFrame:
    """Number the rows of each shard: within small buckets, after all earlier buckets."""
    buckets = count // BUCKET_ROWS + int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("bucket", F.floor(F.col("any") * buckets))
    sizes = placed.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    before = (F.sum("rows").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("rows")).alias("before")
    inside = Window.partitionBy("shard", "bucket").orderBy("any", "doc_id")
    numbered = placed.withColumn("slot", F.row_number().over(inside) - 1).join(sizes.select("shard", "bucket", before), ["shard", "bucket"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("before")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document, for 24 shards of equal bytes."""
    found = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
