"""Relational sinks and sources over JDBC.

Appends run inside ``foreachBatch`` on streams; each micro-batch is one
write.  Reads split the key range into parallel partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> None:
    """Append the rows of ``df`` to ``table``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)


def stream_jdbc_append(stream: DataFrame, url: str, table: str, checkpoint: str,
                       properties: dict | None = None):
    """Append each micro-batch of a stream to ``table``; the checkpoint tracks batches."""
    def write(batch: DataFrame, _epoch: int) -> None:
        jdbc_append(batch, url, table, properties)

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
