"""Concurrent per-record enrichment through a lookup service.

``async_enrich`` runs on the executors with ``mapInPandas``: each Arrow
batch's distinct keys are sent as requests to the service from a thread
pool with at most ``capacity`` requests in flight; a failed or timed-out
request fails the task (and so the job).  Rows keep their order within a
partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor, wait

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

REQUEST_KEYS = 64


def async_enrich(df: DataFrame, key: str, service, out_col: str, out_type: str,
                 capacity: int = 20, timeout: float = 10.0) -> DataFrame:
    """Add ``out_col`` = service(key) for every row; null keys and misses give null."""
    schema = T.StructType(list(df.schema.fields) +
                          [T.StructField(out_col, T._parse_datatype_string(out_type))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=capacity) as pool:
            for pdf in batches:
                keys = [k for k in pd.unique(pdf[key].dropna())]
                chunks = [keys[i:i + REQUEST_KEYS] for i in range(0, len(keys), REQUEST_KEYS)]
                futures = [pool.submit(service, [int(k) if hasattr(k, "item") else k
                                                 for k in c]) for c in chunks]
                done, pending = wait(futures, timeout=timeout)
                if pending:
                    for f in pending:
                        f.cancel()
                    raise TimeoutError(f"lookup did not answer within {timeout} s")
                found: dict = {}
                for f in futures:
                    found.update(f.result())
                out = pdf.copy()
                out[out_col] = pdf[key].map(lambda k: found.get(k) if pd.notna(k) else None)
                yield out

    return df.mapInPandas(run, schema)
