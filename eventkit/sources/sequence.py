"""The integers 0, 1, 2, ... as a stream that resumes where it stopped."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

ROWS_PER_TASK = 1_000_000
ROWS_PER_ARROW_BATCH = 65_536


class SequenceReader(DataSourceStreamReader):
    """Offsets are the next number to read, so a restart goes on right after the last batch."""

    def __init__(self, count: int):
        self.count = count

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        return {"next": self.count}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        first, stop = start["next"], end["next"]
        if stop < first:
            raise ValueError(f"the sequence was read up to {first} before and can't end at {stop}")
        return [InputPartition((n, min(n + ROWS_PER_TASK, stop))) for n in range(first, stop, ROWS_PER_TASK)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        first, stop = partition.value
        for n in range(first, stop, ROWS_PER_ARROW_BATCH):
            numbers = pa.array(range(n, min(n + ROWS_PER_ARROW_BATCH, stop)), pa.int64())
            yield pa.RecordBatch.from_arrays([numbers], names=["value"])


class SequenceSource(DataSource):
    """Option ``count``: how many numbers there are so far.  It may grow from run to run."""

    @classmethod
    def name(cls) -> str:
        return "sequence"

    def schema(self) -> str:
        return "value BIGINT"

    def streamReader(self, schema: StructType) -> SequenceReader:
        return SequenceReader(int(self.options["count"]))


def read_sequence(spark: SparkSession, count: int) -> DataFrame:
    """A stream of the numbers 0 to ``count`` - 1 as ``value``."""
    spark.dataSource.register(SequenceSource)
    return spark.readStream.format("sequence").option("count", count).load()
