"""Message sinks: topic-shaped (key, value) output and bulk document indexing.

No message broker or search cluster is reachable from here, so a topic is a
folder of (key, value) rows and an index is a keyed snapshot of documents;
the transport is the part a deployment replaces.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_message(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows as (key, value) messages: value is the row as compact JSON."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


def write_topic(messages: DataFrame, path: str) -> None:
    """Append (key, value) messages to a topic folder."""
    messages.select("key", "value").write.mode("append").parquet(path)


class BulkBuffer:
    """Collects documents and flushes them by count, byte size or age."""

    def __init__(self, send: Callable[[list[tuple[str, str]]], list[str]], max_docs: int = 1000,
                 max_bytes: int = 5 << 20, max_age: float = 1.0, retries: int = 50,
                 backoff: float = 2.0, sleep: Callable[[float], None] = time.sleep):
        self.send, self.max_docs, self.max_bytes, self.max_age = send, max_docs, max_bytes, max_age
        self.retries, self.backoff, self.sleep = retries, backoff, sleep
        self.docs: list[tuple[str, str]] = []
        self.bytes = 0
        self.started = time.monotonic()

    def add(self, doc_id: str, source: str) -> None:
        if not self.docs:
            self.started = time.monotonic()
        self.docs.append((doc_id, source))
        self.bytes += len(doc_id) + len(source.encode("utf-8"))
        if (len(self.docs) >= self.max_docs or self.bytes >= self.max_bytes or
                time.monotonic() - self.started >= self.max_age):
            self.flush()

    def flush(self) -> None:
        pending = self.docs
        self.docs, self.bytes = [], 0
        for attempt in range(self.retries + 1):
            if not pending:
                return
            rejected = set(self.send(pending))
            pending = [d for d in pending if d[0] in rejected]
            if pending and attempt < self.retries:
                self.sleep(self.backoff)
        if pending:
            raise RuntimeError(f"{len(pending)} documents rejected after {self.retries} retries")


def bulk_lines(docs: list[tuple[str, str]]) -> str:
    """Bulk request body: an action line and a source line per document (NDJSON)."""
    out = []
    for doc_id, source in docs:
        out.append(json.dumps({"index": {"_id": doc_id}}, ensure_ascii=False))
        out.append(source)
    return "\n".join(out) + "\n"


def index_documents(docs: DataFrame, make_send: Callable[[], Callable], max_docs: int = 1000,
                    max_bytes: int = 5 << 20, max_age: float = 1.0, retries: int = 50,
                    backoff: float = 2.0) -> DataFrame:
    """Send (doc_id, source) rows in bulk requests from each partition.

    ``make_send`` builds the transport on the executor; it takes a list of
    documents and returns the ids it rejected.  Returns one row per sent
    document with the number of the bulk request that carried it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = make_send()
        requests = []

        def counting(chunk):
            requests.append(len(chunk))
            return send(chunk)

        buf = BulkBuffer(counting, max_docs, max_bytes, max_age, retries, backoff)
        for pdf in batches:
            for doc_id, source in zip(pdf["doc_id"], pdf["source"]):
                buf.add(doc_id, source)
        buf.flush()
        yield pd.DataFrame({"requests": [len(requests)]})

    return docs.select("doc_id", "source").mapInPandas(run, "requests long")
