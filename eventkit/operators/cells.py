"""Wide-column tables as long rows: (row_key, family, qualifier, version, value).

Puts are applied by keeping the newest versions of each cell; reads are
range scans and multi-gets over row keys.  Spark compares strings as UTF-8
bytes, which is the byte-string order of row keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
TIES = ["kpartition", "koffset", "cell_no"]


def apply_cells(puts: DataFrame, max_versions: int = 1) -> DataFrame:
    """Newest ``max_versions`` puts per cell, numbered 1 (newest) and up.

    Order: version, then kpartition, koffset and cell_no, all descending.
    A ``row_number() <= n`` filter is planned as a group limit that prunes
    rows before the shuffle.
    """
    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc(), F.col("kpartition").desc(),
                                          F.col("koffset").desc(), F.col("cell_no").desc())
    return (puts.withColumn("version_no", F.row_number().over(w).cast("int"))
            .where(F.col("version_no") <= max_versions)
            .select(*CELL, "version_no", "version", "value"))


def read_cells(snapshot: DataFrame, start_key: str = "", stop_key: str | None = None,
               versions: int = 1) -> DataFrame:
    """Cells with start_key <= row_key < stop_key (no upper bound when None)."""
    cond = (F.col("row_key") >= F.lit(start_key)) & (F.col("version_no") <= versions)
    if stop_key is not None:
        cond = cond & (F.col("row_key") < F.lit(stop_key))
    return snapshot.where(cond)


def get_rows(snapshot: DataFrame, keys: DataFrame, versions: int = 1) -> DataFrame:
    """Multi-get: the cells of the row keys in ``keys`` (a one-column DataFrame), as a semi-join."""
    wanted = keys.select(F.col(keys.columns[0]).alias("row_key"))
    return snapshot.where(F.col("version_no") <= versions).join(wanted, "row_key", "left_semi")


def rows_as_maps(cells: DataFrame) -> DataFrame:
    """One row per row key: family -> qualifier -> list of (version, value), newest first."""
    per_q = (cells.groupBy("row_key", "family", "qualifier")
             .agg(F.sort_array(F.collect_list(F.struct("version_no", "version", "value")))
                  .alias("versions")))
    per_f = (per_q.groupBy("row_key", "family")
             .agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "versions")))
                  .alias("qualifiers")))
    return (per_f.groupBy("row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("family", "qualifiers")))
                 .alias("families")))


def merge_cell_changes(puts: DataFrame, deletes: DataFrame, cells: DataFrame | None = None,
                       deleted_rows: DataFrame | None = None,
                       max_versions: int = 1) -> tuple[DataFrame, DataFrame]:
    """Apply puts and whole-row deletes to the snapshot that earlier changes left.

    ``puts`` has the cell columns, ``version``, ``value`` and the tie-breakers of ``apply_cells``;
    ``deletes`` has ``row_key`` and ``version``.  A delete hides every put of its row at or
    before its own version, also one that arrives in a later call, so the newest delete of
    each row belongs to the snapshot.  Returns the new ``cells`` and ``deleted_rows``; applying
    changes in any number of calls and any order gives the same cells as one call.
    """
    if cells is not None:
        puts = puts.select(cells.columns).unionByName(cells)
    if deleted_rows is not None:
        deletes = deletes.select("row_key", "version").unionByName(deleted_rows)
    deleted_rows = deletes.groupBy("row_key").agg(F.max("version").alias("version"))
    newest = deleted_rows.withColumnRenamed("version", "_deleted")
    seen = puts.join(newest, "row_key", "left").where("_deleted IS NULL OR version > _deleted")
    order = Window.partitionBy(*CELL).orderBy(*[F.col(c).desc() for c in ("version", *TIES)])
    seen = seen.dropDuplicates([*CELL, "version", *TIES])  # a put can be delivered again in a later call
    kept = seen.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= max_versions)
    return kept.select(*CELL, "version", "value", *TIES), deleted_rows


def number_versions(cells: DataFrame) -> DataFrame:
    """The cells of a merged snapshot, each version numbered from 1 (newest)."""
    order = Window.partitionBy(*CELL).orderBy(*[F.col(c).desc() for c in ("version", *TIES)])
    return cells.select(*CELL, F.row_number().over(order).alias("version_no"), "version", "value")
