"""Publishing, migration and rollup jobs end to end on the tiny made-up archive."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airledger.operators import ledger as L
from airledger.operators import records, rollup
from airledger.plans import export, maintenance
from airledger.sources.tables import SCHEMAS, SourceTables
from tests import tiny

AS_OF = dt.datetime(2024, 4, 16, 12, 0)


@pytest.fixture()
def root(spark, tmp_path):
    return tiny.write(spark, str(tmp_path / "tables"))


def _files(folder):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if not f.startswith("."))


def test_pending_run_writes_files_then_ledger(spark, root, scratch):
    t = SourceTables(spark, root)
    pub = export.Publisher(spark, t, fmt="csv", root=f"{scratch}/out", work=f"{scratch}/work", as_of=AS_OF)
    outcomes = {(r.sensor_nodes_id, r.day): r for r in pub.export_pending().collect()}
    assert outcomes[(10, dt.date(2024, 3, 10))].records == 4
    assert outcomes[(20, dt.date(2024, 3, 10))].records == 2
    assert len(_files(f"{scratch}/out")) == 2
    ledger = {(r.sensor_nodes_id, r.day): r for r in pub.ledger().collect()}
    assert ledger[(10, dt.date(2024, 3, 10))].exported_on == AS_OF and ledger[(10, dt.date(2024, 3, 10))].version == 1
    assert ledger[(20, dt.date(2024, 3, 10))].has_error is False
    # every exported key is the file that holds its rows
    for r in outcomes.values():
        assert open(r.key, "rb").read().count(b"\r\n") == r.records + 1
    # a second run at the same instant finds nothing to do
    assert pub.export_pending().count() == 0


def test_large_days_are_written_in_pieces(spark, root, scratch):
    t, written = SourceTables(spark, root), []
    for rows in (1, 2, 1000):
        pub = export.Publisher(spark, t, fmt="csv", root=f"{scratch}/{rows}", work=f"{scratch}/work{rows}", as_of=AS_OF, piece_rows=rows)
        pub.export_pending()
        written.append({os.path.basename(p): open(p, "rb").read() for p in _files(f"{scratch}/{rows}")})
    assert written[0] == written[1] == written[2] and len(written[0]) == 2
    located = spark.createDataFrame([(1, dt.date(2024, 1, 1), i % 3, dt.datetime(2024, 1, 1, i // 60, i % 60)) for i in range(900)],
                                    "sensor_nodes_id long, day date, sensors_id long, datetime timestamp")
    pieces = records.with_pieces(located, records.large_day_pieces(located, 100)).groupBy("piece", "pieces").agg(
        F.count("*").alias("n"), F.min(F.struct("sensors_id", "datetime")).alias("lo"), F.max(F.struct("sensors_id", "datetime")).alias("hi"))
    rows = sorted(pieces.collect())
    assert [(r.piece, r.pieces, r.n) for r in rows] == [(i, 9, 100) for i in range(9)]
    assert all(a.hi < b.lo for a, b in zip(rows, rows[1:]))


def test_more_readings_are_written_by_more_tasks(spark, root, scratch, monkeypatch):
    whole, tasks = export.write_location_days, []
    monkeypatch.setattr(export, "write_location_days", lambda *args: tasks.append(args[4]) or whole(*args))
    monkeypatch.setattr(export, "TASK_ROWS", 1)
    pub = export.Publisher(spark, SourceTables(spark, root), fmt="csv", root=f"{scratch}/out", work=f"{scratch}/work", as_of=AS_OF)
    assert pub.write_files().count() > 0
    assert tasks[0] >= pub.tables.measurements.count()


def test_late_reading_rewrites_only_its_file(spark, root, scratch):
    t = SourceTables(spark, root)
    pub = export.Publisher(spark, t, fmt="csv", root=f"{scratch}/out", work=f"{scratch}/work", as_of=AS_OF)
    pub.export_pending()
    before = {p: os.path.getmtime(p) for p in _files(f"{scratch}/out")}
    late = spark.createDataFrame([(1001, dt.datetime(2024, 3, 10, 12), 9.0, None, None, dt.datetime(2024, 4, 20))],
                                 SCHEMAS["measurements"])
    t.measurements.unionByName(late).write.mode("overwrite").parquet(f"{root}/measurements2.parquet")
    os.rename(f"{root}/measurements.parquet", f"{root}/old_measurements.parquet")
    os.rename(f"{root}/measurements2.parquet", f"{root}/measurements.parquet")
    later = dt.datetime(2024, 4, 21)
    report = export.late_days(spark, t, pub.ledger()).collect()
    assert [(r.sensor_nodes_id, r.day, r.late_rows, r.records) for r in report] == [(10, dt.date(2024, 3, 10), 1, 5)]
    pub2 = export.Publisher(spark, t, fmt="csv", root=f"{scratch}/out", work=f"{scratch}/work", as_of=later)
    pub2.commit(L.mark_modified(pub2.ledger(), spark.createDataFrame(
        [(r.sensor_nodes_id, r.day) for r in report], "sensor_nodes_id long, day date"), later))
    redone = pub2.export_pending().collect()
    # the late day is rewritten whole; site 30's claim from 11:50 on 04-16 has expired by now
    assert sorted((r.sensor_nodes_id, r.records) for r in redone) == [(10, 5), (30, 1)]
    after = {p: os.path.getmtime(p) for p in _files(f"{scratch}/out")}
    rewritten = [p for p in before if after[p] != before[p]]
    assert len(rewritten) == 1 and "location-10-20240310" in rewritten[0]


def test_drain_numbers_rounds(spark, root, scratch):
    got = export.drain_export_backlog(spark, root, limit=1, fmt="csv", out=f"{scratch}/out",
                                      work=f"{scratch}/work", as_of=AS_OF).collect()
    assert sorted((r.day, r.sensor_nodes_id, r.batch) for r in got) == [
        (dt.date(2024, 3, 10), 10, 1), (dt.date(2024, 3, 10), 20, 2)]


def test_drain_writes_its_rounds_together_and_versions_the_ledger_after_each(spark, root, scratch, monkeypatch):
    whole, writes = export.Publisher.write, []
    monkeypatch.setattr(export.Publisher, "write", lambda self, wanted: writes.append(1) or whole(self, wanted))
    export.drain_export_backlog(spark, root, limit=1, fmt="csv", out=f"{scratch}/out", work=f"{scratch}/work", as_of=AS_OF)
    store = export.Publisher(spark, SourceTables(spark, root), work=f"{scratch}/work").store
    assert len(writes) == 1
    # The claims of both rounds, then each round's outcomes.
    assert [sorted(r.sensor_nodes_id for r in store.changes(n).collect()) for n in store.pending_updates()] == [[10, 20], [10], [20]]


def test_drain_ends_when_days_changed_after_the_run(spark, root, scratch):
    """With an early ``as_of`` the changes lie ahead, so the days stay pending for later runs."""
    ahead = spark.read.parquet(f"{root}/export_logs.parquet").withColumn("modified_on", F.lit(dt.datetime(2030, 1, 1)))
    export.Publisher(spark, SourceTables(spark, root), fmt="csv", root=f"{scratch}/out", work=f"{scratch}/work").commit(ahead)
    got = export.drain_export_backlog(spark, root, limit=1, fmt="csv", out=f"{scratch}/out", work=f"{scratch}/work").collect()
    assert len({(r.sensor_nodes_id, r.day) for r in got}) == len(got) > 1


class Killed(Exception):
    """Stands in for a run that is killed."""


def _cut_off(monkeypatch, method, times):
    """The ``times``-th call of a publisher's method dies at its end instead of returning."""
    whole, calls = getattr(export.Publisher, method), []

    def dies(self, *args):
        result = whole(self, *args)
        calls.append(1)
        if len(calls) == times:
            raise Killed
        return result

    monkeypatch.setattr(export.Publisher, method, dies)


# After the claims are stored, after the files are written, and after the ledger has recorded them.
@pytest.mark.parametrize("method,times", [("_store", 1), ("write", 1), ("update", 2)])
def test_drain_restarts_where_it_was_killed(spark, root, scratch, monkeypatch, method, times):
    run = lambda: export.drain_export_backlog(spark, root, limit=1, fmt="csv", out=f"{scratch}/out", work=f"{scratch}/work", as_of=AS_OF)
    with monkeypatch.context() as patched, pytest.raises(Killed):
        _cut_off(patched, method, times)
        run()
    rows = sorted((r.day, r.sensor_nodes_id, r.batch, r.records, r.has_error) for r in run().collect())
    assert rows == [(dt.date(2024, 3, 10), 10, 1, 4, False), (dt.date(2024, 3, 10), 20, 2, 2, False)]
    ledger = export.Publisher(spark, SourceTables(spark, root), work=f"{scratch}/work").ledger()
    assert {(r.sensor_nodes_id, r.exported_on) for r in ledger.filter("records > 0 and version = 1").collect()} == {(10, AS_OF), (20, AS_OF)}


def test_outdated_days_of_unknown_sites_are_recorded(spark, root, scratch):
    unknown = spark.createDataFrame([(999, dt.date(2024, 3, 1), dt.datetime(2024, 3, 2))], "sensor_nodes_id long, day date, exported_on timestamp")
    pub = export.Publisher(spark, SourceTables(spark, root), fmt="csv", root=f"{scratch}/out", work=f"{scratch}/work", as_of=AS_OF)
    pub.commit(pub.ledger().unionByName(unknown, allowMissingColumns=True))
    pub.export(L.outdated_days(pub.ledger()))
    assert L.outdated_days(pub.ledger()).count() == 0
    assert [(r.records, r.key) for r in pub.ledger().filter("sensor_nodes_id = 999").collect()] == [(0, None)]


def test_empty_day_gets_no_file(spark, root, scratch):
    days = spark.createDataFrame([(10, dt.date(2024, 2, 1))], "sensor_nodes_id long, day date")
    got = export.export_location_days(spark, root, days, fmt="parquet", out=f"{scratch}/out").collect()
    assert [(r.key, r.records, r.has_error) for r in got] == [(None, 0, False)]
    assert _files(f"{scratch}/out") == []


def test_bad_format_is_refused(spark, root, scratch):
    with pytest.raises(ValueError):
        export.export_pending(spark, root, fmt="json", out=f"{scratch}/out")


def test_migrate_copies_files(spark, root, scratch):
    store = f"{scratch}/bucket"
    src = f"{store}/records/csv.gz/country=us/locationid=10/location-10-20240309.csv.gz"
    os.makedirs(os.path.dirname(src))
    open(src, "wb").write(b"x")
    got = maintenance.migrate_layout(spark, root, storage_root=store, work=f"{scratch}/work").collect()
    assert [(r.sensor_nodes_id, r.outcome) for r in got] == [(10, "moved")]
    assert os.path.exists(f"{store}/records/csv.gz/locationid=10/year=2024/month=03/location-10-20240309.csv.gz")
    assert os.path.exists(src)  # the source is kept
    plan = maintenance.migrate_layout(spark, root, dry_run=True, work=f"{scratch}/work2").collect()
    assert [r.outcome for r in plan] == [None]


def test_rollup_replaces_only_given_hours(spark, root, scratch):
    t = SourceTables(spark, root)
    table = f"{scratch}/rollup"
    rollup.refresh_hourly_rollup(spark, t.measurements, table)
    before = {(r.sensors_id, r.hour): r.readings for r in rollup.read_rollup(spark, table).collect()}
    extra = spark.createDataFrame([(1001, dt.datetime(2024, 3, 10, 5, 0), 4.0, None, None, dt.datetime(2024, 4, 1)),
                                   (2001, dt.datetime(2024, 3, 10, 12, 0), 1.0, None, None, dt.datetime(2024, 4, 1))],
                                  SCHEMAS["measurements"])
    more = t.measurements.unionByName(extra)
    written = rollup.refresh_hourly_rollup(spark, more, table, [dt.datetime(2024, 3, 10, 5)])
    after = {(r.sensors_id, r.hour): r.readings for r in rollup.read_rollup(spark, table).collect()}
    assert written == 1
    assert after[(1001, dt.datetime(2024, 3, 10, 5))] == before[(1001, dt.datetime(2024, 3, 10, 5))] + 1
    assert after[(2001, dt.datetime(2024, 3, 10, 12))] == before[(2001, dt.datetime(2024, 3, 10, 12))]
    assert len(after) == len(before)
    nan_hour = [r for r in rollup.read_rollup(spark, table).collect()
                if r.sensors_id == 1002 and r.hour == dt.datetime(2024, 3, 10, 12)][0]
    assert (nan_hour.readings, nan_hour.value_count, nan_hour.min_value) == (1, 0, None)


def test_rollup_refresh_keeps_older_versions(spark, root, scratch):
    t = SourceTables(spark, root)
    table = f"{scratch}/rollup"
    rollup.refresh_hourly_rollup(spark, t.measurements, table)
    days = sorted(os.listdir(table))
    first = {d: sorted(os.listdir(f"{table}/{d}")) for d in days if d.startswith("day_key=")}
    assert first and all(v == ["v=000001"] for v in first.values())
    rollup.refresh_hourly_rollup(spark, t.measurements, table, [dt.datetime(2024, 3, 10, 5)])
    second = {d: sorted(os.listdir(f"{table}/{d}")) for d in first}
    assert second["day_key=20240310"] == ["v=000001", "v=000002"]
    assert all(v == ["v=000001"] for d, v in second.items() if d != "day_key=20240310")
    assert not [n for n in os.listdir(table) if n.startswith("_")]  # the run's staging is gone


def test_replayed_epoch_lands_once(spark, root, scratch):
    from airledger.streaming.jobs import LandedTables

    t = SourceTables(spark, root)
    landed = LandedTables(t, f"{scratch}/work")
    assert landed.land(t.measurements, 0)
    assert not landed.land(t.measurements, 0)
    assert landed.measurements.count() == t.measurements.count()


def test_dump_keeps_existing_days_and_cleans_its_staging(spark, root, scratch):
    from airledger.plans import dump

    out = f"{scratch}/dumps"
    first = dump.write_days(spark, SourceTables(spark, root).measurements, dt.date(2024, 3, 9),
                            dt.date(2024, 3, 11), out)
    before = {p: sorted(os.listdir(p)) for p in first}
    stamps = {p: [os.path.getmtime(os.path.join(p, n)) for n in names] for p, names in before.items()}
    again = dump.write_days(spark, SourceTables(spark, root).measurements, dt.date(2024, 3, 10),
                            dt.date(2024, 3, 12), out)
    assert again[:2] == first[1:]
    for p in first:
        assert sorted(os.listdir(p)) == before[p]
        assert [os.path.getmtime(os.path.join(p, n)) for n in before[p]] == stamps[p]
    assert not [n for n in os.listdir(out) if n.startswith("_")]
    rows = dump.read_dumps(spark, again).count()
    assert rows == dump.read_dumps(spark, [again[-1]]).count() + dump.read_dumps(spark, again[:2]).count()


def test_arriving_readings_store_a_small_ledger_update_in_one_file(spark, root, scratch):
    from airledger.streaming.jobs import ArrivalHandler

    tables = SourceTables(spark, root)
    handler = ArrivalHandler(spark, tables, scratch, publish=False, clock=lambda: AS_OF)
    handler(tables.measurements, 0)
    changed = handler.store.changes(1)
    assert {(r.sensor_nodes_id, r.day, r.modified_on) for r in changed.collect()} == {
        (10, dt.date(2024, 3, 9), AS_OF), (10, dt.date(2024, 3, 10), AS_OF), (20, dt.date(2024, 3, 10), AS_OF),
        (30, dt.date(2024, 1, 15), AS_OF)}
    assert len(changed.inputFiles()) == 1


def test_busy_site_without_a_large_day_is_not_cut(spark, root, scratch):
    pub = export.Publisher(spark, SourceTables(spark, root), fmt="csv", root=f"{scratch}/out", work=f"{scratch}/work", piece_rows=4)
    records_of = {(r.sensor_nodes_id, r.day): r.records for r in pub.write_files().collect()}
    assert records_of[(10, dt.date(2024, 3, 10))] == 4 and records_of[(10, dt.date(2024, 3, 9))] == 1
    assert os.listdir(f"{scratch}/work/busy") and not os.path.exists(f"{scratch}/work/pieces")
