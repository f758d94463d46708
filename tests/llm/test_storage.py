"""Stored tables: how their rows reach Python, and the session afterwards."""

from __future__ import annotations

import pyarrow as pa

from sigaudit.llm.storage import WHILE_WRITING, stored


def test_long_rows_reach_python_in_small_batches(spark):
    def batch_sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    before = {key: spark.conf.get(key) for key in WHILE_WRITING}
    rows = spark.range(0, 40, numPartitions=1).selectExpr("repeat('x', 1000000) AS text")
    sizes = [row["size"] for row in stored(rows.mapInArrow(batch_sizes, "size long"), "batch-sizes").collect()]
    assert sum(sizes) >= 40_000_000 and max(sizes) < 12_000_000
    assert {key: spark.conf.get(key) for key in WHILE_WRITING} == before
