from __future__ import annotations

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents of the given texts, with columns whose names clash with those of results."""

    def make(texts, ids=None):
        rows = [(i, t) for i, t in zip(ids or range(len(texts)), texts)]
        df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
        return df.select("*", F.lit(None).cast("string").alias("lang"), F.lit("x").alias("row"), F.lit(1).alias("spans"), F.lit(2).alias("text_key"))

    return make
