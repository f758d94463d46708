"""Edge cases of times, offsets, file names and late rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sigaudit.functions.timecols import ntz_literal, wall_clock_digits, wall_clock_text
from sigaudit.operators import crawl
from sigaudit.sources import crawl_log, staging
from sigaudit.streaming import harvest


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_text_in_an_hour_that_the_session_zone_skips(new_york):
    time = ntz_literal("2024-03-10 02:30:00")
    row = new_york.range(1).select(wall_clock_text(time), wall_clock_digits(time)).first()
    assert tuple(row) == ("2024-03-10 02:30:00", "20240310023000")


def test_a_folder_below_staging_is_skipped_whatever_its_name(spark):
    paths = ["file:/data/staging/a.json", "file:/data/staging/x/staging/b.json"]
    files = spark.createDataFrame([(p, None, 0) for p in paths], "path string, modification_time timestamp, length long")
    assert [row["file_name"] for row in staging.scan_staging(files).collect()] == ["a.json"]


def test_links_come_from_href_alone(spark):
    html = "<a data-href='/x.pdf' href='/y.pdf'>y</a>"
    found = spark.range(1).select(F.regexp_extract(F.lit(html), crawl._ANCHOR_HREF, 2)).first()[0]
    assert found == "/y.pdf"


def test_log_values_keep_their_outer_spaces(spark, tmp_path):
    line = ("2024-01-01 00:00:00", " P ", "a.crl", "http://x", "SUCCESS")
    crawl_log.append_crawl_log(spark.createDataFrame([line], list(crawl.LOG_COLUMNS)), str(tmp_path / "log"))
    assert [tuple(row) for row in crawl_log.read_crawl_log_text(spark, str(tmp_path / "log")).collect()] == [line]


def test_appended_lines_keep_their_breaks_below_one_header(spark, tmp_path):
    folder, schema = tmp_path / "log", ", ".join(f"{name} string" for name in crawl.LOG_COLUMNS)
    lines = [("2024-01-01 00:00:00", "P\nQ", 'a "b".crl', "http://x", "SUCCESS"), ("t", "c\rd", "e\r\nf", None, "g,h"),
             tuple(crawl.LOG_COLUMNS)]
    for line in lines:
        crawl_log.append_crawl_log(spark.createDataFrame([line], schema), str(folder))
    found = [tuple(row) for row in crawl_log.read_crawl_log_text(spark, str(folder)).collect()]
    assert sorted(found) == sorted(lines)
    texts = [file.read_text() for file in sorted(folder.glob("*.csv"))]
    assert texts[0] == ",".join(crawl.LOG_COLUMNS) + "\n"
    assert [text.startswith("timestamp,") for text in texts[1:]].count(True) == 1  # the line that looks like a header


def test_a_failed_refresh_leaves_the_old_table(spark, tmp_path):
    folder = str(tmp_path / "clean")
    rows = spark.createDataFrame([(None, "P", "a.crl", "http://x", "SUCCESS", dt.date(2024, 1, 1), "crl")], crawl.CLEAN_LOG_SCHEMA)
    for psre in ("P", "Q"):
        rows = rows.withColumn("psre_name", F.lit(psre))
        assert [row["psre_name"] for row in crawl_log.refresh_crawl_table(rows, folder).collect()] == [psre]
    broken = rows.union(rows).withColumn("status", F.when(F.rand() >= 0, F.raise_error(F.lit("lost"))).cast("string"))
    with pytest.raises(Exception, match="lost"):
        crawl_log.refresh_crawl_table(broken, folder)
    assert [row["psre_name"] for row in crawl_log.read_crawl_table(spark, folder).collect()] == ["Q"]
    assert crawl_log.refresh_crawl_table(rows.limit(0), folder).count() == 1


def test_lines_appended_late_count_in_the_trend(spark, tmp_path):
    folder, schema = str(tmp_path / "log"), ", ".join(f"{name} string" for name in crawl.LOG_COLUMNS)
    for day in ("2024-05-02", "2024-05-01"):
        line = (f"{day} 08:00:00", "P", "a.crl", "http://x", "SUCCESS")
        spark.createDataFrame([line, line], schema).write.mode("append").parquet(folder)
        harvest.run_harvest_trend(spark.readStream.schema(schema).parquet(folder), str(tmp_path / "trend"))
    trend = harvest.current_trend(spark, str(tmp_path / "trend")).collect()
    assert sorted((str(row["day"]), row["n"]) for row in trend) == [("2024-05-01", 1), ("2024-05-02", 1)]
