"""Table writers: day partitions, exports, audit copies, no silent overwrite."""

import datetime as dt
import json
import os

import pytest

from sightline.sources import sinks

T0 = dt.datetime(2026, 12, 3, 23, 58, 0)


def decisions(spark):
    rows = [
        (T0 + dt.timedelta(minutes=i), f"s{i % 3}", "c1", 0.1 * (i % 10), 0.8, ["low_referrer_entropy"], "count", "v", {"k": str(i)})
        for i in range(6)
    ]
    return spark.createDataFrame(
        rows,
        "ts timestamp, session_id string, channel_id string, score double, confidence double, reasons array<string>, "
        "action string, model_version string, features map<string,string>",
    )


def test_write_decisions_partitions_and_audit(spark, tmp_path):
    dec = decisions(spark)
    table, audit = str(tmp_path / "decisions"), str(tmp_path / "audit")
    sinks.write_decisions(dec, table, audit)
    days = sorted(d for d in os.listdir(table) if d.startswith("day="))
    assert days == ["day=2026-12-03", "day=2026-12-04"]
    back = spark.read.parquet(table)
    assert back.count() == 6
    records = [json.loads(r.value) for r in spark.read.text(audit).collect()]
    assert len(records) == 6 and {r["session_id"] for r in records} == {"s0", "s1", "s2"}
    with pytest.raises(Exception):
        sinks.write_decisions(dec, table, str(tmp_path / "audit2"))


def test_exports(spark, tmp_path):
    dec = decisions(spark)
    for fmt in ("json", "csv", "parquet"):
        sinks.export_table(dec, str(tmp_path / fmt), fmt)
    assert spark.read.parquet(str(tmp_path / "parquet")).count() == 6
    assert spark.read.json(str(tmp_path / "json")).count() == 6
    csv = spark.read.option("header", True).csv(str(tmp_path / "csv"))
    assert csv.count() == 6 and json.loads(csv.first()["reasons"]) == ["low_referrer_entropy"]


def test_batch_attempts_are_never_overwritten(spark, tmp_path):
    dec = decisions(spark)
    base = str(tmp_path / "log")
    first = sinks.write_batch(dec, base, 0)
    second = sinks.write_batch(dec.limit(2), base, 0)
    assert first != second and os.path.exists(first) and os.path.exists(second)
    committed = sinks.committed_batches(spark, base)
    assert len(committed) == 1
