"""Dumps, families, estimates and stamps in cases that plain data does not show."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cellar.functions.text import epoch_millis_utc
from cellar.operators.versions import approx_count_rows
from cellar.plans.loads import LoadTables
from cellar.plans.stored import import_files
from cellar.sources.records import read_records
from cellar.tables import CellTables, TableError


def cells(spark, *rows):
    return spark.createDataFrame(list(rows), "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING")


def test_a_dump_keeps_families_that_look_like_numbers(spark, scratch):
    store = CellTables(spark, f"{scratch}/store")
    store.create("a", ["007"])
    store.create("b", ["007"])
    store.append(cells(spark, ("k", "007", "q", 1, "v")), table="a")
    store.export("a", f"{scratch}/dump")
    store.restore(f"{scratch}/dump", "b")
    assert [tuple(r)[1:] for r in store.scan("b").select("table_name", "row_key", "family", "value").collect()] == [("k", "007", "v")]


def test_attached_cells_are_read_in_place_and_new_cells_win(spark, scratch):
    store = CellTables(spark, f"{scratch}/store")
    store.create("t", ["f"])
    old = cells(spark, ("k", "f", "q", 5, "old"), ("j", "odd", "q", 5, "kept")).withColumns(
        {"table_name": F.lit("t"), "load_id": F.lit(1)}
    )
    store.attach(old)
    store.append(cells(spark, ("k", "f", "q", 5, "new")), table="t")
    assert {r["row_key"]: r["value"] for r in store.scan("t").collect()} == {"k": "new", "j": "kept"}
    with pytest.raises(Exception, match="Undeclared family"):
        store.append(cells(spark, ("k", "odd", "q", 5, "refused")), table="t")
    store.add_families("t", store.held_families("t"))
    assert store.families("t") == ["f", "odd"]
    store.drop("t")
    assert store.scan().count() == 0
    with pytest.raises(TableError):
        store.scan("t")


def test_an_empty_key_counts_in_estimates(spark):
    rows = spark.createDataFrame([("t", ""), ("t", "a"), ("t", "b")], "table_name STRING, row_key STRING")
    assert round(approx_count_rows(rows).first()["approx_rows"], 3) == 3


def test_stamps_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:00.123' a, TIMESTAMP_NTZ'2026-03-08 03:30:00' b, TIMESTAMP_NTZ'1969-12-31 23:59:59.5' c")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = tuple(times.select(*(epoch_millis_utc(F.col(c)) for c in "abc")).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == (1772937000123, 1772940600000, -500)


def test_parallel_reading_refuses_separators_that_overlap_themselves(spark, scratch):
    with pytest.raises(ValueError, match="overlap"):
        read_records(spark, scratch, "###", whole_files=False)


def test_a_later_load_wins_after_the_clock_was_set_back(spark, scratch, monkeypatch):
    CellTables(spark, f"{scratch}/store").create("t", ["f"])
    for clock, value in ((2000, "first"), (1000, "second")):
        monkeypatch.setattr("cellar.tables._now_us", lambda: clock)
        CellTables(spark, f"{scratch}/store").append(cells(spark, ("k", "f", "q", 1, value)), table="t")
    assert [r["value"] for r in CellTables(spark, f"{scratch}/store").scan("t").collect()] == ["second"]


def test_a_lookup_filters_the_scan_and_a_drop_removes_files(spark, scratch):
    store = CellTables(spark, f"{scratch}/store")
    store.create("a b", ["f"])
    store.append(cells(spark, ("k", "f", "q", 1, "v"), ("j", "f", "q", 1, "w")), table="a b")
    found = store.get("a b", ["k"])
    assert [r["value"] for r in found.collect()] == ["v"]
    plan = found._jdf.queryExecution().toString()
    assert "EqualTo(row_key,k)" in plan or "In(row_key, [k])" in plan
    store.drop("a b")
    assert not list(Path(scratch, "store/cells").glob("*/*/*.parquet"))


def test_a_failed_strict_load_names_file_record_and_error(spark, scratch):
    # Made up for the test: one clean file and one whose second record has no separator.
    files = spark.sql("""
        SELECT id AS file_id, 1L AS spec_id, concat('/in/', id) AS path, body,
               TIMESTAMP_NTZ'2026-01-02' AS written_at, TIMESTAMP_NTZ'2026-01-03' AS arrived_at
        FROM VALUES (1L, 'a$1#b$2'), (2L, 'c$3#broken#d$4') AS t(id, body)""")
    specs = spark.sql("""
        SELECT 1L AS spec_id, 't' AS target, 'HBASE_ROW_KEY,f:q' AS columns, '$' AS field_sep, '#' AS record_sep,
               CAST(NULL AS STRING) AS strip_until, 'fail' AS on_bad, CAST(NULL AS BIGINT) AS stamp_ts,
               CAST(NULL AS STRING) AS bulk_output, 'separator' AS source""")
    families = spark.sql("SELECT 't' AS table_name, 'f' AS family, TIMESTAMP_NTZ'2026-01-01' AS created_at")
    store = CellTables(spark, f"{scratch}/store")
    store.create_many(families)
    result = import_files(LoadTables(files, specs, families), store)
    assert [r.asDict() for r in result.failures.collect()] == [
        {"file_id": 2, "first_bad_record": 1, "first_error": "No delimiter", "path": "/in/2"}
    ]
    assert sorted(r["row_key"] for r in store.scan("t").collect()) == ["a", "b"]
