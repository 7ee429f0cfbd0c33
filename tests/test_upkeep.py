"""Removal of rows from stored tables, and alerts on silent sources, on small tables worked out by hand."""

import datetime as dt

from sightline.operators import outages, upkeep
from sightline.sources.sinks import write_table

UTC = dt.timezone.utc


def at(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def test_only_files_with_removed_rows_are_replaced(spark, tmp_path):
    rows = [(f"s{i % 3}", at(2026, 9, 28 + i // 10 % 2, i % 24) if i < 20 else at(2026, 12, 5, i % 24), i) for i in range(40)]
    source, out = str(tmp_path / "requests"), str(tmp_path / "out")
    write_table(spark.createDataFrame(rows, "session_id string, ts timestamp, n int"), source, sort_by=("session_id",))
    table = spark.read.parquet(source)
    # A lifetime of 94 days ends within 2026-09-29: one day goes, one partly, one stays.
    sweep = upkeep.run_retention({"requests": table}, out, at(2027, 1, 1, 12), {"requests": ("ts", "93 days", "94 days")})
    tiers = {r.tier: r.rows for r in sweep.collect()}
    expired = {n for _, ts, n in rows if ts <= at(2026, 9, 29, 12)}
    cold = {n for _, ts, n in rows if ts <= at(2026, 9, 30, 12)} - expired
    assert tiers == {"expired": len(expired), "cold": len(cold), "hot": 40 - len(expired) - len(cold)} and cold
    assert {r.n for r in upkeep.current_rows(table, f"{out}/hot/requests").collect()} == set(range(40)) - expired - cold
    assert {r.n for r in spark.read.parquet(f"{out}/cold/requests").collect()} == cold
    files = spark.read.parquet(f"{out}/hot/requests/files").collect()
    assert {str(r.day): r.removed > 0 for r in files} == {"2026-09-28": True, "2026-09-29": True, "2026-12-05": False}
    assert spark.read.schema(table.schema).parquet(f"{out}/hot/requests/rows").where("day = '2026-12-05'").count() == 0
    # The stored files themselves are left alone.
    assert spark.read.parquet(source).count() == 40


def test_calendar_lifetimes(spark):
    rows = [(at(2026, 8, 31),), (at(2026, 8, 31, 0, 0, 1),), (at(2019, 8, 28),), (at(2020, 2, 29),), (at(2030, 1, 1),), (None,)]
    tiers = upkeep.retention_tiers(spark.createDataFrame(rows, "ts timestamp"), "decision_log", at(2027, 2, 28)).collect()
    assert [r.tier for r in tiers] == ["cold", "hot", "expired", "expired", "hot", "expired"]


def test_erased_people_and_their_sessions(spark, tmp_path):
    def stored(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    tables = {
        "player_beacons": stored("b", [("v1", "s1"), ("v2", "s2\t"), ("v3", "s3")], "viewer_id string, session_id string"),
        "chat_log": stored("c", [("v1",), ("v3",), ("V1",)], "user_id string"),
        "cdn_requests": stored("r", [("s1",), (" s1\n",), ("s2",), ("S4",), ("s4",), (None,)], "session_id string"),
    }
    requests = spark.createDataFrame([("viewer", "\tv1 "), ("viewer", "v1"), ("session", "s4\n"), ("session", "S2")], "subject_type string, subject_id string")
    counts = upkeep.run_subject_erasure(tables, requests, str(tmp_path / "out")).collect()
    assert {tuple(r) for r in counts} == {("player_beacons", 3, 1, 2), ("chat_log", 3, 1, 2), ("cdn_requests", 6, 3, 3)}
    assert {r[0] for r in upkeep.current_rows(tables["cdn_requests"], str(tmp_path / "out/cdn_requests")).collect()} == {"s2", "S4", None}


def test_silence_at_the_start_the_middle_and_the_end(spark):
    start, end = at(2026, 12, 30), at(2026, 12, 30, 0, 10)
    signs = [("a", at(2026, 12, 30, 0, m, s)) for m, s in ((2, 0), (2, 59), (3, 1), (6, 30), (7, 0))] + [("a", at(2026, 12, 29)), ("b", end), ("c", None), ("x", start)]
    table = spark.createDataFrame(signs, "source string, at timestamp")
    got = {tuple(r) for r in outages.source_outages(table, start, end, 2, ("a", "b", "c")).collect()}

    def minute(m):
        return at(2026, 12, 30, 0, m).replace(tzinfo=None)

    assert got == {
        ("a", minute(0), minute(2), 2, minute(1), False), ("a", minute(4), minute(6), 2, minute(5), False), ("a", minute(8), minute(10), 2, minute(9), True),
        ("b", minute(0), minute(10), 10, minute(1), True), ("c", minute(0), minute(10), 10, minute(1), True),
    }
    assert outages.source_outages(table, start, end, 3, ("a",)).collect() == []
