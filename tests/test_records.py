"""Record dumps as tables, compared with a plain-Python reading of the same dump
(hand-built records, and the entries of the staged envelopes)."""

from __future__ import annotations

import json
import os

import pandas as pd

from sigaudit.operators import records
from sigaudit.plans import ingest_jobs

# Made-up verifier records for the test, in dump order; some keys carry stray
# spaces, one record is not an object, one is not JSON, one repeats a key.
DUMP = [
    '{"code": 200, "Signer ": "Ana", "Issuer": "CN=A CA", "LTV": "Support LTV"}',
    '{"Signer": "Budi", "code": 1002, " Serial Number ": "01AB", "Validity": null}',
    '{"Signer": "", "Signer ": "Cici", "Extra": true, "nested": {"b": 1, "a": [2, 3]}}',
    '[1, 2, 3]',
    'not json at all',
    '{"code": 1, "code": 2}',
    '﻿{"Issuer": "CN=B CA", "code": "500"}',
]


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), sort_keys=True)
    return str(value)


def brute_force_dump(texts: list[str]) -> tuple[list[str], list[tuple]]:
    """Column names and rows the dump should give, record by record."""
    parsed = []
    for text in texts:
        try:
            value = json.loads(text.lstrip("﻿"), object_pairs_hook=lambda p: ("object", p))
        except ValueError:
            value = None
        parsed.append(value[1] if isinstance(value, tuple) else None)
    raw_keys: list[str] = []
    for pairs in parsed:
        for key, _ in pairs or []:
            if key not in raw_keys:
                raw_keys.append(key)
    columns: dict[str, list[str]] = {}
    for key in raw_keys:
        known = next((name for name in columns if name.lower() == key.strip().lower()), key.strip())
        columns.setdefault(known, []).append(key)
    rows = []
    for pairs in parsed:
        keys = [k for k, _ in pairs or []]
        record = {} if pairs is None or len(keys) != len(set(keys)) else json.loads(texts[len(rows)].lstrip("﻿"))
        row = []
        for raws in columns.values():
            values = [_text(record.get(k)) for k in raws if record.get(k) is not None]
            row.append(values[0] if values else None)
        rows.append(tuple(row))
    return list(columns), rows


def test_record_dump_matches_brute_force(spark):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(DUMP)], "seq int, record string")
    got = records.read_record_dump(frame, "record", ("seq",))
    names, rows = brute_force_dump(DUMP)
    assert got.columns == names
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)
    assert names[:3] == ["code", "Signer", "Issuer"]


def test_empty_dump_has_the_entry_columns(spark):
    frame = spark.createDataFrame([], "seq int, record string")
    got = records.read_record_dump(frame, "record", ("seq",))
    assert tuple(got.columns) == records.EMPTY_DUMP_COLUMNS
    assert got.count() == 0


def _admitted_json(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    nested = "/staging/" in path and "/" in path.split("/staging/", 1)[1]
    skipped = nested or name.startswith(("~$", ".")) or name.lower().endswith(".tmp")
    return not skipped and "." in name and name.rsplit(".", 1)[1].lower() == "json"


def test_record_dump_of_staged_envelopes_matches_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        files = pd.read_parquet(os.path.join(tables, "staged_files.parquet")).sort_values("path")
        texts = []
        for path, content in zip(files["path"], files["content"]):
            if not _admitted_json(path):
                continue
            try:
                envelope = json.loads(bytes(content).decode("utf-8").lstrip("﻿"))
            except ValueError:
                continue
            data = envelope.get("data") if isinstance(envelope, dict) else None
            if isinstance(data, list):
                texts += [json.dumps(item) for item in data]
        names, rows = brute_force_dump(texts)
        got = ingest_jobs.read_record_dump_report(spark, tables)
        assert got.columns == names
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)


def test_keys_that_differ_in_case_share_a_column(spark, tmp_path):
    rows = [(0, '{"location": "a", "code": 1}'), (1, '{"Location ": "b"}')]
    got = records.read_record_dump(spark.createDataFrame(rows, "seq int, record string"), "record", ("seq",))
    got.write.parquet(str(tmp_path / "dump"))
    stored = spark.read.parquet(str(tmp_path / "dump"))
    assert stored.columns == ["location", "code"]
    assert sorted(map(tuple, stored.collect()), key=repr) == [("a", "1"), ("b", None)]
