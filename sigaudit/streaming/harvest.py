"""The daily harvest trend, kept current as the crawl log grows.

The log is read as a stream.  Each micro-batch adds its successful downloads to a table with a
partition for each day, and then counts only the days that it touched again, over the different
lines of each.  So a line counts however late it is appended, exact duplicates count once, and
the stream itself keeps no state.  A replayed micro-batch stores its lines twice, which changes
no count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigaudit.operators.crawl import LOG_COLUMNS, SUCCESS, read_crawl_log

TREND_SCHEMA = "psre_name string, n long, day date"


def successful_lines(log: DataFrame) -> DataFrame:
    """Different log lines of successful downloads, with their ``day``."""
    lines = read_crawl_log(log, distinct=False)
    wanted = lines.filter((F.col("status") == SUCCESS) & F.col("timestamp").isNotNull() & F.col("psre_name").isNotNull())
    return wanted.dropDuplicates(list(LOG_COLUMNS)).withColumn("day", F.to_date("timestamp"))


def recount(batch: DataFrame, lines_path: str, trend_path: str) -> None:
    """Add a batch of log lines, and replace the counts of the days it touches."""
    spark = batch.sparkSession
    new = successful_lines(batch).checkpoint(eager=True)
    new.write.mode("append").partitionBy("day").parquet(lines_path)
    # One row for each day of the calendar at most, by which the other days' partitions are skipped.
    days = F.broadcast(new.select("day").distinct())
    touched = spark.read.schema(new.schema).parquet(lines_path).join(days, "day", "left_semi")
    counts = touched.dropDuplicates(list(LOG_COLUMNS)).groupBy("day", "psre_name").agg(F.count(F.lit(1)).alias("n"))
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(trend_path)


def run_harvest_trend(log_stream: DataFrame, root: str) -> None:
    """Bring the trend under ``root`` up to date with all log files that are there."""
    query = (log_stream.writeStream.foreachBatch(lambda batch, _: recount(batch, f"{root}/lines", f"{root}/trend"))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def current_trend(spark: SparkSession, root: str) -> DataFrame:
    from sigaudit.sources.warehouse import path_exists

    if not path_exists(spark, f"{root}/trend"):
        return spark.createDataFrame([], TREND_SCHEMA).select("day", "psre_name", "n")
    return spark.read.schema(TREND_SCHEMA).parquet(f"{root}/trend").select("day", "psre_name", "n")
