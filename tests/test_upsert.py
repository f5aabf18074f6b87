"""The keyed upsert table: newest version wins, replays change nothing, compaction keeps the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StructType

from hearthlens.sources.upsert import UpsertTable, _in_order

from test_plans import plan

SCHEMA = "Id long, price int, ingested_at timestamp_ntz"


def t(day):
    return dt.datetime(2008, 1, day)


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def current(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_newest_delivery_wins_and_replays_are_harmless(spark, tmp_path):
    schema = rows(spark, []).schema
    table = UpsertTable(spark, str(tmp_path), schema, "Id", "ingested_at")
    assert current(table) == []
    table.merge(rows(spark, [(1, 100, t(1)), (2, 200, t(1)), (2, 200, t(1))]), 0)
    table.merge(rows(spark, [(1, 150, t(5))]), 1)
    # A late delivery of an older version must not revert the newer one.
    table.merge(rows(spark, [(1, 90, t(3)), (3, 300, t(2))]), 2)
    expected = [(1, 150, t(5)), (2, 200, t(1)), (3, 300, t(2))]
    assert current(table) == expected
    # Replaying a delivery under its own epoch changes nothing.
    table.merge(rows(spark, [(1, 150, t(5))]), 1)
    assert current(table) == expected
    table.compact(1)
    assert current(table) == expected
    table.merge(rows(spark, [(2, 250, t(9))]), 3)
    table.compact(3)
    assert current(table) == [(1, 150, t(5)), (2, 250, t(9)), (3, 300, t(2))]


def test_a_half_written_snapshot_is_never_read(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "t"), StructType.fromDDL("id long, v int, at int"), "id", "at")
    rows = spark.range(100).selectExpr("id", "1 AS v", "1 AS at")
    table.merge(rows, 0)
    # What a compaction leaves that stopped midway.
    rows.limit(30).write.parquet(f"{table.base_path}/upto=0")
    assert table.read().count() == 100
    table.compact(0)
    table.merge(rows.limit(10).selectExpr("id", "2 AS v", "2 AS at"), 1)
    table.compact(0)
    assert table.read().count() == 100 and table.read().filter("v = 2").count() == 10


def test_a_stopped_run_resumes_at_the_first_unapplied_delivery(spark, tmp_path, monkeypatch):
    # Made-up deliveries: c repeats a row of a, b arrives last but holds an older version of id 1.
    data = [(1, 100, t(2), "a"), (2, 200, t(2), "a"), (2, 200, t(2), "a"), (2, 250, t(3), "c"), (1, 90, t(4), "d"), (3, 300, t(4), "b"), (1, 80, t(1), "e")]
    deliveries = spark.createDataFrame(data, SCHEMA + ", file string")
    table = UpsertTable(spark, str(tmp_path), rows(spark, []).schema, "Id", "ingested_at")
    merge, merged = UpsertTable.merge, []

    def merge_until_stopped(self, batch, epoch):
        if len(merged) == 3:
            # The rows are stored, but the run ends before the ledger says so.
            merge(self, batch, epoch)
            merged.append(None)
            raise KeyboardInterrupt
        merged.append({row.file for row in batch.collect()})
        merge(self, batch, epoch)

    monkeypatch.setattr(UpsertTable, "merge", merge_until_stopped)
    try:
        table.apply_deliveries(deliveries, "file")
    except KeyboardInterrupt:
        pass
    assert merged == [{"e"}, {"a"}, {"c"}, None]
    assert sorted(map(tuple, table.applied().collect())) == [("a", 1), ("c", 2), ("e", 0)]
    table.apply_deliveries(deliveries, "file")
    assert merged[4:] == [{"b"}, {"d"}]
    expected = [(1, 90, t(4)), (2, 250, t(3)), (3, 300, t(4))]
    assert current(table) == expected
    table.apply_deliveries(deliveries, "file")
    assert len(merged) == 6

    at_once = UpsertTable(spark, str(tmp_path / "other"), rows(spark, []).schema, "Id", "ingested_at")
    monkeypatch.setattr(UpsertTable, "merge", merge)
    at_once.apply_deliveries(deliveries, "file", at_once=4)
    assert current(at_once) == expected and at_once.applied().agg({"epoch": "max"}).first()[0] == 1


def test_a_long_backlog_takes_a_bounded_number_of_merges(spark, tmp_path):
    # Made-up deliveries of one row each; every id comes twice.
    deliveries = spark.range(30).selectExpr("id % 15 AS Id", "int(id) AS price", "timestamp_ntz'2008-01-01' + make_interval(0, 0, 0, id) AS ingested_at", "string(id) AS file")
    table = UpsertTable(spark, str(tmp_path), rows(spark, []).schema, "Id", "ingested_at")
    table.apply_deliveries(deliveries, "file", at_once=2, merges=4)
    applied = sorted((int(r.delivery), r.epoch) for r in table.applied().collect())
    assert applied == [(i, i // 8) for i in range(30)]
    assert [r[:2] for r in current(table)] == [(i, i + 15) for i in range(15)]


def test_reading_moves_no_rows_between_tasks(spark, tmp_path):
    schema = rows(spark, []).schema
    table = UpsertTable(spark, str(tmp_path), schema, "Id", "ingested_at", buckets=3)
    for day in (1, 2):
        table.merge(rows(spark, [(i, day, t(day)) for i in range(day, 20)]), day)
    # The number of buckets stays that of the stored table.
    reopened = UpsertTable(spark, str(tmp_path), schema, "Id", "ingested_at", buckets=5)
    assert "Exchange" not in plan(reopened.read())
    assert current(reopened) == [(1, 1, t(1))] + [(i, 2, t(2)) for i in range(2, 20)]


def test_a_table_without_buckets_is_kept_current(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), rows(spark, []).schema, "Id", "ingested_at")
    rows(spark, [(1, 100, t(1)), (2, 200, t(1))]).write.parquet(f"{table.changes_path}/epoch=0")
    table.merge(rows(spark, [(1, 150, t(5))]), 1)
    assert current(table) == [(1, 150, t(5)), (2, 200, t(1))]


def test_a_backlog_is_looked_through_once(spark, tmp_path, monkeypatch):
    # Made-up deliveries of two rows each, of which one has no id.
    made = spark.range(20).selectExpr("if(id % 2 = 0, id, NULL) AS Id", "int(id) AS price", "timestamp_ntz'2008-01-01' + make_interval(0, 0, 0, id) AS ingested_at", "string(id div 2) AS file")
    made.write.parquet(f"{tmp_path}/deliveries")
    merge, read = UpsertTable.merge, []

    def merge_and_note(self, batch, *args):
        read.append((sorted({row.file for row in batch.collect()}), any("/deliveries/" in path for path in batch.inputFiles())))
        merge(self, batch, *args)

    monkeypatch.setattr(UpsertTable, "merge", merge_and_note)
    table = UpsertTable(spark, f"{tmp_path}/table", rows(spark, []).schema, "Id", "ingested_at")
    table.apply_deliveries(spark.read.parquet(f"{tmp_path}/deliveries"), "file", at_once=4)
    assert read == [(["0", "1", "2", "3"], False), (["4", "5", "6", "7"], False), (["8", "9"], False)]
    assert {(r.Id, r.price) for r in table.read().collect()} == {(i, i) for i in range(0, 20, 2)} | {(None, 19)}
    table.apply_deliveries(made.where("false"), "file")
    assert len(read) == 3


def test_deliveries_are_numbered_across_ranges(spark):
    deliveries = spark.range(100).selectExpr("(id * 37) % 100 AS number").selectExpr("number div 3 AS first", "format_string('%03d', number) AS delivery")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        placed = _in_order(deliveries).collect()
    finally:
        spark.conf.set(setting, "true")
    assert len({r.range for r in placed}) > 1
    assert {r.delivery: r.place for r in placed} == {f"{i:03d}": i for i in range(100)}
