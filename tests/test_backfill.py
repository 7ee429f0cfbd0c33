"""Decisions added after an outage: the right ones, once."""

import duckdb
import pytest

from helpers import assert_same_rows, data_dir
from sightline.plans import decisions
from sightline.sources.tables import Tables


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_adds_what_is_missing_and_nothing_again(spark, tmp_path, sf):
    t, out = Tables(spark, data_dir(sf)), str(tmp_path)
    added = decisions.run_backfill(t.cdn_requests, t.decision_log, f"{out}/decisions", f"{out}/audit")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("cdn_requests", "decision_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(sf)}/{name}.parquet')")
    expected = con.execute(decisions.MISSING_DECISIONS_SQL).df()
    assert len(expected) > 0
    assert_same_rows(added.drop("features").toPandas(), expected)

    table = spark.read.parquet(f"{out}/decisions")
    assert table.count() == spark.read.text(f"{out}/audit").count() == len(expected)
    key = ["channel_id", "session_id", "ts"]
    known = t.decision_log.select(*key).union(table.select(*key))
    assert decisions.run_backfill(t.cdn_requests, known, f"{out}/decisions", f"{out}/audit").count() == 0
    assert spark.read.parquet(f"{out}/decisions").count() == len(expected)


def test_a_window_covers_only_itself(spark):
    t = Tables(spark, data_dir("sf0.001"))
    every = decisions.batch_decisions(t.cdn_requests)
    first = every.orderBy("ts", "session_id", "channel_id").limit(1)
    left = decisions.missing_decisions(t.cdn_requests, first)
    assert left.count() == every.count() - 1
    assert decisions.missing_decisions(t.cdn_requests, every.limit(0)).count() == every.count()
