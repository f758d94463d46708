"""Intermediate tables of corpus jobs.

A step whose result is read more than once is written to the shared folder that
``spark.checkpoint.dir`` names and read back.  That cuts the lineage, so the loss
of an executor never repeats the step, and every reader sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sigaudit.session import scratch_path

#: Spark removes a query's shuffle files as soon as it ends, instead of when the driver next collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows go to Python in batches of so many bytes at most.  A task holds a batch several times over, in Spark and in Python.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
WHILE_WRITING = {CLEAN_UP: "true", BATCH_BYTES: "8m"}


def stored(df: DataFrame, purpose: str, *partition_columns: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the stored table.

    Its shuffle files go when it is written: nothing reads them again.  The table itself
    stays until :func:`discard` is called with it.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, purpose), {key: spark.conf.get(key) for key in WHILE_WRITING}
    try:
        for key, value in WHILE_WRITING.items():
            spark.conf.set(key, value)
        df.write.partitionBy(*partition_columns).parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_path = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`stored` returned, once all that is made from it has been written."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
