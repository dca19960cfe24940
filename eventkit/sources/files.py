"""File sources: text lines, typed CSV, pruned Parquet, Parquet footers,
key/value text files, generated and inline rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text files under ``path``."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",",
             line_sep: str | None = None, header: bool = False, comment: str | None = None,
             timestamp_format: str | None = None) -> DataFrame:
    """Typed CSV scan; the schema is declared, never inferred."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", header)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if comment is not None:
        reader = reader.option("comment", comment)
    if timestamp_format is not None:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str | Column],
                 predicate: Column | None = None) -> DataFrame:
    """Parquet scan with a projection and a filter, both pushed into the reader."""
    df = spark.read.parquet(path)
    if predicate is not None:
        df = df.where(predicate)
    return df.select(*columns)


def list_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[str]:
    """Data file paths under ``path`` (a file or a folder), from the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.endswith(suffix) and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return out


STATS_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("row_group", T.IntegerType()),
    T.StructField("rows", T.LongType()), T.StructField("column", T.StringType()),
    T.StructField("null_count", T.LongType()), T.StructField("min_value", T.StringType()),
    T.StructField("max_value", T.StringType()), T.StructField("min_key", T.StringType()),
    T.StructField("max_key", T.StringType()), T.StructField("bytes", T.LongType())])


def _stat_text(v) -> tuple[str | None, str | None]:
    """Text form of a statistic and a key that sorts like the value."""
    import datetime as dt
    if v is None:
        return None, None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = v.strftime("%Y-%m-%d %H:%M:%S.%f")
        return text, text
    if isinstance(v, bool):
        return str(v).lower(), str(int(v))
    if isinstance(v, int):
        return str(v), f"{v + (1 << 63):020d}"
    if isinstance(v, float):
        return repr(v), None
    if isinstance(v, bytes):
        v = v.decode("utf-8", "replace")
    return str(v), str(v)


def _footer_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq
    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            fs, local = pafs.FileSystem.from_uri(path if "://" in path else
                                                 path.replace("file:", "file://", 1))
            with fs.open_input_file(local) as fh:
                meta = pq.ParquetFile(fh).metadata
            for g in range(meta.num_row_groups):
                rg = meta.row_group(g)
                for c in range(rg.num_columns):
                    col = rg.column(c)
                    st = col.statistics
                    has = st is not None and st.has_min_max
                    mn, mn_key = _stat_text(st.min) if has else (None, None)
                    mx, mx_key = _stat_text(st.max) if has else (None, None)
                    rows.append((path, g, rg.num_rows, col.path_in_schema.split(".")[-1],
                                 st.null_count if st is not None else None, mn, mx, mn_key,
                                 mx_key, col.total_compressed_size))
        yield pd.DataFrame(rows, columns=[f.name for f in STATS_SCHEMA.fields])


def parquet_footer_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per file, row group and column chunk: rows, null count, min, max and bytes.

    The file list becomes a DataFrame and footers are read on the executors;
    no data page is read.
    """
    files = list_files(spark, path)
    paths = spark.createDataFrame([(p,) for p in files], "path string")
    paths = paths.repartition(max(1, min(len(files), spark.sparkContext.defaultParallelism)))
    return paths.mapInPandas(_footer_rows, STATS_SCHEMA)


def parquet_stats(spark: SparkSession, path: str) -> DataFrame:
    """Column-chunk statistics merged per column across row groups and files."""
    chunks = parquet_footer_stats(spark, path)
    return chunks.groupBy("column").agg(
        F.sum("rows").alias("num_values"), F.sum("null_count").alias("null_count"),
        F.min_by("min_value", "min_key").alias("min_value"),
        F.max_by("max_value", "max_key").alias("max_value"),
        F.count(F.lit(1)).alias("row_groups"), F.sum("bytes").alias("total_bytes"))


def read_key_value_file(spark: SparkSession, path: str) -> DataFrame:
    """Text file as (offset, line): the byte offset where each line starts and its text.

    Uses Hadoop's line reader, which splits at '\\n', '\\r' and '\\r\\n' and
    reports byte offsets; splits of one large file are read in parallel.
    """
    sc = spark.sparkContext
    rdd = sc.newAPIHadoopFile(path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
                              "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "offset long, line string")


def generate(spark: SparkSession, rows: int, fields: dict[str, tuple], seed: int = 0,
             partitions: int | None = None) -> DataFrame:
    """Random rows: ``fields`` maps a name to ("long", lo, hi) or ("string", length).

    Values come from ``xxhash64(id, seed, field)``, so a run is repeatable and
    each partition generates its own range of ids.
    """
    base = spark.range(0, rows, numPartitions=partitions)
    cols = []
    for i, (name, spec) in enumerate(fields.items()):
        h = F.abs(F.xxhash64(F.col("id"), F.lit(seed), F.lit(i)))
        if spec[0] == "long":
            lo, hi = spec[1], spec[2]
            cols.append((F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).alias(name))
        else:
            cols.append(F.substring(F.sha2(h.cast("string"), 256), 1, spec[1]).alias(name))
    return base.select(*cols)


def sequence_source(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Integers lo..hi inclusive as ``value``."""
    return spark.range(lo, hi + 1).withColumnRenamed("id", "value")


def from_values(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Inline rows coerced to a declared schema."""
    return spark.createDataFrame(rows, schema)
