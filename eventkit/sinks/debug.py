"""Debug sinks: print a few rows under a label, or keep a stream's output in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_rows(df: DataFrame, label: str, n: int = 20) -> None:
    """Print up to ``n`` rows under a label (a bounded peek, never the whole result)."""
    print(f"== {label}")
    df.show(n, truncate=False)


def memory_sink(stream: DataFrame, name: str, output_mode: str = "append"):
    """Run a stream into an in-memory table named ``name`` for tests and inspection."""
    return (stream.writeStream.format("memory").queryName(name).outputMode(output_mode)
            .trigger(availableNow=True).start())
