"""Running streams to completion and reading their sinks back.

Streams read Parquet folders with a declared schema (file sources never
infer), and ``availableNow`` triggers consume everything present, in
micro-batches of ``max_files`` files, then stop.  A restart with the same
checkpoint resumes exactly where the last run committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_stream(spark: SparkSession, path: str, schema: StructType | str,
                max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                max_records_per_file: int | None = None, output_mode: str = "append",
                fmt: str = "parquet", max_state_partitions: int | None = None) -> StreamingQuery:
    """Start a file sink that consumes what is available and stops.

    The file sink commits files only together with the checkpoint, so a
    restart neither loses nor repeats output.

    State is kept in ``spark.sql.shuffle.partitions`` partitions, each of which writes files in every
    micro-batch, also without rows.  ``max_state_partitions`` bounds them; a checkpoint keeps the number it began with.
    """
    w = (df.writeStream.format(fmt).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).option("path", path)
         .trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    conf, name = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    partitions = conf.get(name)
    if max_state_partitions is None or int(partitions) <= max_state_partitions:
        return w.start()
    conf.set(name, max_state_partitions)
    try:
        return w.start()
    finally:
        conf.set(name, partitions)


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, however long it takes; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batches(df: DataFrame, checkpoint: str, fn, output_mode: str = "append") -> StreamingQuery:
    """Apply ``fn(batch_df, batch_id)`` to each micro-batch (idempotent sinks only)."""
    return (df.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
