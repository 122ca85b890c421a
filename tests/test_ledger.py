"""Ledger selections and transitions on the tiny made-up archive."""

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F

from airledger.functions import metadata
from airledger.functions.ranking import with_position
from airledger.operators import ledger as L
from airledger.operators import records as R
from airledger.sinks.ledger_store import LedgerStore
from airledger.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA, SourceTables
from tests import tiny

AS_OF = dt.datetime(2024, 4, 16, 12, 0)


@pytest.fixture(scope="module")
def t(spark, tmp_path_factory):
    return SourceTables(spark, tiny.write(spark, str(tmp_path_factory.mktemp("tiny"))))


def _by_key(df):
    return {(r.sensor_nodes_id, r.day): r for r in df.collect()}


def test_pending(spark, t):
    got = _by_key(L.pending_days(spark, t.export_logs, t.sensor_nodes, t.timezones, AS_OF))
    # (10, 03-10): claimed long ago, claim expired; (20, 03-10): modified after export;
    # (30, 01-15): claimed ten minutes before as_of, not yet expired; (10, 03-09) is current
    assert set(got) == {(10, dt.date(2024, 3, 10)), (20, dt.date(2024, 3, 10))}
    assert got[(10, dt.date(2024, 3, 10))].stale_claim is True
    assert [got[k].position for k in sorted(got, key=lambda k: (k[1], k[0]))] == [1, 2]
    early = L.pending_days(spark, t.export_logs, t.sensor_nodes, t.timezones, dt.datetime(2024, 3, 11, 4, 30))
    assert {(r.sensor_nodes_id, r.day) for r in early.collect()} == set()


def test_claims_and_exports(spark, t):
    ledger = t.export_logs
    taken = L.pending_days(spark, ledger, t.sensor_nodes, t.timezones, AS_OF, limit=1)
    queued = _by_key(L.mark_queued(ledger, taken, AS_OF))
    assert queued[(10, dt.date(2024, 3, 10))].queued_on == AS_OF
    assert queued[(20, dt.date(2024, 3, 10))].queued_on is None

    outcomes = spark.createDataFrame([(20, dt.date(2024, 3, 10), 2, "k", 9)],
                                     "sensor_nodes_id long, day date, records long, key string, msec long")
    done = _by_key(L.mark_exported(ledger, outcomes, AS_OF))[(20, dt.date(2024, 3, 10))]
    assert (done.exported_on, done.records, done.key, done.version, done.has_error) == (AS_OF, 2, "k", 1, False)
    assert json.loads(done.metadata) == {"msec": 9}  # success after an error keeps only msec


def test_error_merges_metadata(spark, t):
    failures = spark.createDataFrame([(10, dt.date(2024, 3, 9), "AccessDenied", "Access Denied")],
                                     "sensor_nodes_id long, day date, error string, message string")
    row = _by_key(L.mark_error(t.export_logs, failures, AS_OF))[(10, dt.date(2024, 3, 9))]
    assert row.has_error is True and row.exported_on == dt.datetime(2024, 3, 11)
    assert json.loads(row.metadata) == {"msec": 12, "error": "AccessDenied", "message": "Access Denied",
                                        "at": "2024-04-16T12:00:00+00:00"}


def test_moves(spark, t):
    moves = spark.createDataFrame([(10, dt.date(2024, 3, 9), "s3://b/new")], "sensor_nodes_id long, day date, new_key string")
    row = _by_key(L.mark_moved(t.export_logs, moves, AS_OF))[(10, dt.date(2024, 3, 9))]
    assert row.key == "s3://b/new" and row.checked_on == AS_OF
    assert json.loads(row.metadata)["moved_from"].endswith("location-10-20240309.csv.gz")
    failed = spark.createDataFrame([(20, dt.date(2024, 3, 10), "NoSuchKey", "gone")],
                                   "sensor_nodes_id long, day date, error string, message string")
    row = _by_key(L.mark_move_error(t.export_logs, failed, AS_OF))[(20, dt.date(2024, 3, 10))]
    assert row.has_error is True  # unchanged from before, not set by the failed move
    assert json.loads(row.metadata)["error"] == "NoSuchKey"


def test_modified_and_reset(spark, t):
    touched = spark.createDataFrame([(10, dt.date(2024, 3, 9)), (99, dt.date(2024, 3, 1))], "sensor_nodes_id long, day date")
    got = _by_key(L.mark_modified(t.export_logs, touched, AS_OF))
    assert got[(10, dt.date(2024, 3, 9))].modified_on == AS_OF
    assert got[(99, dt.date(2024, 3, 1))].modified_on == AS_OF and got[(99, dt.date(2024, 3, 1))].key is None
    assert len(got) == 5


def test_outdated(spark, t):
    got = _by_key(L.outdated_days(t.export_logs))
    assert list(got) == [(10, dt.date(2024, 3, 9))] and got[(10, dt.date(2024, 3, 9))].version == 0


def test_positions_without_limit_match_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    got = sorted((r.g, r.k, r.position) for r in with_position(df, ["g", "k"]).collect())
    assert [p for _, _, p in got] == list(range(1, 5001))
    limited = with_position(df, ["g", "k"], 10).collect()
    assert sorted(r.position for r in limited) == list(range(1, 11))


def test_store_skips_a_snapshot_left_by_a_failed_write(spark, t, scratch):
    import os

    store = LedgerStore(spark, f"{scratch}/ledger")
    first = store.commit(t.export_logs)
    os.makedirs(f"{scratch}/ledger/snapshot-000002")  # a write that died before its _SUCCESS marker
    assert store.snapshots() == [1]
    assert store.latest().count() == first.count()
    store.commit(t.export_logs.limit(1))
    assert store.snapshots() == [1, 3]
    assert store.latest().count() == 1
    assert os.listdir(f"{scratch}/ledger/snapshot-000002") == []


def _rows(df):
    return sorted(map(str, df.select(*LEDGER_COLUMNS).collect()))


def test_updates_store_only_changed_rows(spark, t, scratch):
    store, whole = LedgerStore(spark, f"{scratch}/ledger", compact_after=3), t.export_logs
    day = lambda *pairs: spark.createDataFrame([(n, dt.date(2024, 3, d)) for n, d in pairs], "sensor_nodes_id long, day date")
    later = AS_OF + dt.timedelta(hours=1)
    steps = [
        (day((10, 9), (77, 1)), lambda rows, days: L.mark_modified(rows, days, AS_OF), 2),  # one known day, one new
        (day((10, 9), (88, 1)), lambda rows, days: L.mark_queued(rows, days, AS_OF), 1),  # unknown days are not claimed
        (day((10, 9), (20, 10)), lambda rows, days: L.mark_modified(rows, days, AS_OF), 1),  # the first keeps all its values
        (day((10, 9)), lambda rows, days: L.mark_modified(rows, days, later), 1),
    ]
    for days, transition, changed in steps:
        number = store.update(t.export_logs, days, lambda rows: transition(rows, days))
        whole = transition(whole, days)
        assert store.changes(number).count() == changed
        assert _rows(store.current(t.export_logs)) == _rows(whole)
    assert store.snapshots() == [4] and store.pending_updates() == [5]


def test_a_stop_during_an_update_or_a_compaction_loses_nothing(spark, t, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger")
    days = spark.createDataFrame([(10, dt.date(2024, 3, 9))], "sensor_nodes_id long, day date")
    mark = lambda rows: L.mark_modified(rows, days, AS_OF)
    store.update(t.export_logs, days, mark)
    before = _rows(store.current(t.export_logs))
    for left in ("changes-000002", "snapshot-000003"):  # data files without their marker
        shutil.copytree(f"{scratch}/ledger/changes-000001", f"{scratch}/ledger/{left}", ignore=shutil.ignore_patterns("*_SUCCESS*"))
    assert _rows(store.current(t.export_logs)) == before
    assert _rows(store.compact(t.export_logs)) == before and store.snapshots() == [4]
    assert _rows(store.current(t.export_logs)) == before == _rows(store.latest())


def test_unknown_metadata_stays(spark):
    rows = spark.createDataFrame([('{"msec": 7, "own": {"a": [1]}, "error": "old"}',), ('{"own": null}',), (None,)], "metadata string")
    got = rows.select(metadata.merge(F.col("metadata"), error=F.lit("E"))).collect()
    assert [json.loads(r[0]) for r in got] == [{"msec": 7, "error": "E", "own": {"a": [1]}}, {"error": "E", "own": None}, {"error": "E"}]


def test_long_lists_of_days_are_not_broadcast(spark, scratch):
    # Packed so well that the planner would take the list for a short one.
    spark.range(2000).selectExpr("id AS sensor_nodes_id", "DATE'2024-03-10' AS day").write.parquet(f"{scratch}/days")
    days = spark.read.parquet(f"{scratch}/days")
    ledger = days.select("*", *(F.lit(None).cast(LEDGER_SCHEMA[c].dataType).alias(c) for c in LEDGER_COLUMNS if c not in L.KEY))

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(R.join_dimension(ledger, days, L.KEY, "left_semi"))
    for joined in (R.join_dimension(ledger, days, L.KEY, "left_semi", max_rows=1999), L.mark_queued(ledger, days, AS_OF)):
        assert "BroadcastHashJoin" not in plan(joined)
        assert joined.count() == 2000
