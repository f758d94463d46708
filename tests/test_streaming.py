"""Streaming jobs: final results equal their batch twins and survive restarts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from sigaudit.operators import crawl, loaders
from sigaudit.plans import streaming_jobs
from sigaudit.plans.streaming_jobs import run_available_now
from sigaudit.sources.tables import read_table, stream_table
from sigaudit.streaming import arrivals
from tests.test_loaders import envelope, signed_pdf, staged


def brute_force_cooldown(frame: pd.DataFrame, seconds: int = 3) -> set[tuple]:
    kept = set()
    for path, group in frame.dropna().groupby("path"):
        last = None
        for ts in sorted(set(group["ts"])):
            if last is None or (ts - last).total_seconds() >= seconds:
                kept.add((path, ts))
                last = ts
    return kept


def _as_set(df) -> set[tuple]:
    return {(r.path, pd.Timestamp(r.ts).tz_localize(None)) for r in df.collect()}


def test_dedupe_arrivals_matches_brute_force(spark, sf001):
    got = _as_set(streaming_jobs.dedupe_arrivals_report(spark, sf001))
    frame = pd.read_parquet(os.path.join(sf001, "file_arrivals.parquet"))
    assert got == brute_force_cooldown(frame)


def test_dedupe_arrivals_on_a_table_matches_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        got = arrivals.dedupe_arrivals(read_table(spark, tables, "file_arrivals"))
        frame = pd.read_parquet(os.path.join(tables, "file_arrivals.parquet"))
        assert _as_set(got) == brute_force_cooldown(frame)
        assert got.count() == len(_as_set(got))


def test_dedupe_arrivals_on_a_table_with_runs_across_slices(spark):
    base = dt.datetime(2024, 1, 1, 0, 58, 0)
    step = dt.timedelta(seconds=1.5)
    # Made-up events: one hot path firing every 1.5 s for three hours (a run
    # crossing several slices), repeated times, a gap of exactly the cooldown
    # at a slice boundary, and quiet paths.
    hot = [("/staging/hot.json", base + i * step) for i in range(7200)]
    edge = [("/staging/edge.json", dt.datetime(2024, 1, 1, 0, 59, 58)),
            ("/staging/edge.json", dt.datetime(2024, 1, 1, 1, 0, 1)),
            ("/staging/edge.json", dt.datetime(2024, 1, 1, 1, 0, 1)),
            ("/staging/edge.json", dt.datetime(2024, 1, 1, 1, 0, 2))]
    quiet = [(f"/staging/q{i % 7}.json", base + dt.timedelta(seconds=97 * i)) for i in range(200)]
    frame = pd.DataFrame(hot + edge + quiet + hot[:50], columns=["path", "ts"])
    got = arrivals.dedupe_arrivals(spark.createDataFrame(frame, "path string, ts timestamp"))
    assert _as_set(got) == brute_force_cooldown(frame)
    assert got.count() == len(_as_set(got))


def test_dedupe_arrivals_hand_case_and_restart(spark, scratch):
    folder = os.path.join(scratch, "in")
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    # One path at 0, 2, 3 and 5 s keeps 0 and 3; a duplicate time counts once;
    # the second file arrives out of order.
    first = pd.DataFrame({"path": ["/staging/a.json"] * 3 + ["/staging/b.json"],
                          "ts": [base, base + dt.timedelta(seconds=3), base + dt.timedelta(seconds=3),
                                 base + dt.timedelta(seconds=1)]})
    second = pd.DataFrame({"path": ["/staging/a.json", "/staging/a.json"],
                           "ts": [base + dt.timedelta(seconds=2), base + dt.timedelta(seconds=5)]})
    os.makedirs(os.path.join(folder, "file_arrivals.parquet"))
    first.to_parquet(os.path.join(folder, "file_arrivals.parquet", "part-0.parquet"), coerce_timestamps="us")
    second.to_parquet(os.path.join(folder, "file_arrivals.parquet", "part-1.parquet"), coerce_timestamps="us")
    sink, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        stream = stream_table(spark, folder, "file_arrivals")
        accepted = arrivals.dedupe_arrivals(stream, allowed_lateness="0 seconds")
        run_available_now(accepted.writeStream.format("parquet").outputMode("append"), sink, ckpt)
    rows = spark.read.schema(arrivals.OUTPUT_SCHEMA).parquet(sink)
    assert _as_set(rows) == {("/staging/a.json", base), ("/staging/a.json", base + dt.timedelta(seconds=3)),
                             ("/staging/b.json", base + dt.timedelta(seconds=1))}
    assert rows.count() == len(_as_set(rows))
    table = spark.createDataFrame(pd.concat([first, second]), "path string, ts timestamp")
    assert _as_set(arrivals.dedupe_arrivals(table)) == _as_set(rows)


def test_dedupe_arrivals_job_keeps_events_that_come_in_a_later_run(spark, scratch):
    table, root = os.path.join(scratch, "file_arrivals.parquet"), os.path.join(scratch, "arrivals")
    base = dt.datetime(2024, 3, 10, 2, 30)
    # Made-up events: the second run brings one older than all of the first.
    runs = [[("/staging/a.json", base + dt.timedelta(seconds=s)) for s in times] for times in ((10, 12, 13), (0, 11))]
    os.makedirs(table)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for i, events in enumerate(runs):
            pd.DataFrame(events, columns=["path", "ts"]).to_parquet(os.path.join(table, f"part-{i}.parquet"), coerce_timestamps="us")
            for session_zone in ("Asia/Jakarta", "America/New_York"):
                spark.conf.set("spark.sql.session.timeZone", session_zone)
                got = _as_set(streaming_jobs.dedupe_arrivals_report(spark, scratch, root))
                assert got == brute_force_cooldown(pd.DataFrame(sum(runs[:i + 1], []), columns=["path", "ts"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_dedupe_arrivals_stream_does_not_depend_on_the_session_zone(spark, sf001, scratch):
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for session_zone in ("UTC", "Asia/Jakarta"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            sink = os.path.join(scratch, session_zone.replace("/", "-"))
            accepted = arrivals.dedupe_arrivals(stream_table(spark, sf001, "file_arrivals"), allowed_lateness="0 seconds")
            run_available_now(accepted.writeStream.format("parquet").outputMode("append"), sink, sink + "-checkpoint")
            found.append(_as_set(spark.read.schema(arrivals.OUTPUT_SCHEMA).parquet(sink)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] and found[0] == found[1]


def test_stream_harvest_trend_equals_batch_and_survives_restart(spark, sf001, scratch):
    for _ in range(2):
        streamed = {tuple(r) for r in streaming_jobs.stream_harvest_trend_report(spark, sf001, scratch).collect()}
    batch = crawl.daily_harvest_trend(crawl.read_crawl_log(read_table(spark, sf001, "crawl_log")))
    assert streamed == {tuple(r) for r in batch.collect()}


def test_late_log_lines_change_only_their_own_days(spark, scratch):
    table, root = os.path.join(scratch, "crawl_log.parquet"), os.path.join(scratch, "trend")
    os.makedirs(table)

    def add(name, lines):
        """Made-up log lines: (time, provider, file)."""
        rows = [(time, provider, file, "https://a.example/x", "SUCCESS") for time, provider, file in lines]
        pd.DataFrame(rows, columns=["timestamp", "psre_name", "file_name", "source_url", "status"]).to_parquet(os.path.join(table, name))
        return {(str(r["day"]), r["psre_name"], r["n"]) for r in streaming_jobs.stream_harvest_trend_report(spark, scratch, root).collect()}

    first = [("2024-03-01 10:00:00", "A", "x"), ("2024-03-01 10:00:00", "A", "x"), ("2024-03-02 10:00:00", "B", "y")]
    assert add("1.parquet", first) == {("2024-03-01", "A", 1), ("2024-03-02", "B", 1)}
    days = {name: os.listdir(os.path.join(root, "trend", name)) for name in os.listdir(os.path.join(root, "trend")) if "=" in name}
    late = [("2024-03-01 10:00:00", "A", "x"), ("2024-03-01 11:00:00", "A", "z"), ("2024-03-01 09:00:00", "C", "z")]
    assert add("2.parquet", late) == {("2024-03-01", "A", 2), ("2024-03-01", "C", 1), ("2024-03-02", "B", 1)}
    assert os.listdir(os.path.join(root, "trend", "day=2024-03-02")) == days["day=2024-03-02"]


def test_staging_stream_loads_new_files_and_goes_on_past_bad_ones(spark, scratch):
    root = os.path.join(scratch, "ingest")
    spark.createDataFrame([("Arka CA", 1)], "psre_name string, is_active int").write.parquet(f"{scratch}/provider_whitelist.parquet")
    for name in ("staged_files", "staged_pdfs"):
        staged(spark, []).write.parquet(f"{scratch}/{name}.parquet")

    def run(name, files):
        staged(spark, files).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        return sorted(r[0] for r in streaming_jobs.stream_ingest_staging_report(spark, scratch, root).select("arrival.source_id").collect())

    first = run("staged_files", [("a.json", envelope("Ani")), ("bad.json", b"{"), ("code.json", envelope("Budi").replace(b"200, \"Signer", b"\"x\", \"Signer"))])
    assert first == ["/staging/a.json"]
    assert run("staged_pdfs", [("c.pdf", signed_pdf())]) == ["/staging/a.json"] + ["/staging/c.pdf"] * 3
    rejects = {(r["path"], r["reason"]) for r in spark.read.parquet(f"{root}/rejects").collect()}
    assert rejects == {("file:/staging/bad.json", loaders.UNREADABLE), ("file:/staging/code.json", loaders.BAD_CODE)}


def test_staging_stream_parses_loaded_files_once(spark, scratch, monkeypatch):
    spark.createDataFrame([("Arka CA", 1)], "psre_name string, is_active int").write.parquet(f"{scratch}/provider_whitelist.parquet")
    # Made-up files, one of them unreadable.
    staged(spark, [("a.json", envelope("Ani")), ("bad.json", b"{")]).write.parquet(f"{scratch}/staged_files.parquet")
    staged(spark, [("c.pdf", signed_pdf())]).write.parquet(f"{scratch}/staged_pdfs.parquet")
    again, file_rejects = [], loaders.file_rejects
    monkeypatch.setattr(loaders, "file_rejects", lambda files: again.extend(r["path"] for r in files.select("path").collect()) or file_rejects(files))
    streaming_jobs.stream_ingest_staging_report(spark, scratch, os.path.join(scratch, "ingest"))
    assert again == ["file:/staging/bad.json"]
