"""Compaction, undone loads and bulk files that tables take as they are."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cellar.operators.versions import key_range_starts
from cellar.tables import CellTables, TableError, read_bulk, write_bulk, write_bulk_by_range

CELLS = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"


def cells(spark, *rows):
    return spark.createDataFrame(list(rows), CELLS)


def contents(store: CellTables) -> tuple[list, list]:
    return sorted(map(tuple, store.scan().collect())), sorted(map(tuple, store.count_rows().collect()))


def files(folder: str) -> set[str]:
    return {str(p) for p in Path(folder).rglob("*.parquet")}


@pytest.fixture
def store(spark, scratch):
    """Two tables: versions of one cell from several loads, cells read in place, and bulk files."""
    made = CellTables(spark, f"{scratch}/store")
    made.create("t", ["f", "g"])
    made.create("other", ["f"])
    made.attach(cells(spark, ("k", "f", "q", 1, "attached"), ("old", "f", "q", 1, "x")).withColumns({"table_name": F.lit("t"), "load_id": F.lit(3)}))
    for ts, value in ((5, "five"), (9, "late"), (7, "seven"), (9, "later")):
        made.append(cells(spark, ("k", "f", "q", ts, value)), table="t")
    made.append(cells(spark, ("k", "f", "q", 2, "other")), table="other")
    write_bulk(cells(spark, ("k", "f", "q", 8, "bulk"), ("b", "g", "", 1, "bulk")), f"{scratch}/bulk")
    made.add_bulk(f"{scratch}/bulk", "t")
    return made


def test_compaction_keeps_scans_and_later_loads_still_win(spark, store, scratch):
    before = contents(store)
    store.compact(2, ["t"])
    assert contents(store) == contents(CellTables(spark, f"{scratch}/store")) == before
    kept = {(r["row_key"], r["ts"], r["value"]) for r in store.versions("t").collect()}
    assert kept == {("k", 9, "later"), ("k", 8, "bulk"), ("old", 1, "x"), ("b", 1, "bulk")}
    store.append(cells(spark, ("k", "f", "q", 9, "last")), table="t")
    assert [r["value"] for r in store.get("t", ["k"]).collect()] == ["last"]
    with pytest.raises(TableError):
        store.compact(2, ["unknown"])


def test_a_compaction_that_fails_changes_nothing(spark, store, scratch):
    before, versions = contents(store), store.versions("t").count()
    with pytest.raises(Exception, match="disk full"):
        store._rewrite(["t"], lambda c: c.withColumn("value", F.when(F.col("ts") == 8, F.raise_error(F.lit("disk full"))).otherwise(F.col("value"))))
    for reader in (store, CellTables(spark, f"{scratch}/store")):
        assert reader.count_rows("other").first()["row_count"] == 1
    assert contents(store) == before and store.versions("t").count() == versions


def test_an_undone_load_leaves_no_trace(spark, store):
    load = store.append(cells(spark, ("k", "f", "q", 99, "faulty"), ("new", "g", "q", 1, "faulty")), table="t")
    assert store.get("t", ["new"]).count() == 1
    store.remove_load(load)
    assert {r["value"] for r in store.scan("t").collect()} == {"later", "x", "bulk"}
    before = contents(store)
    store.remove_load(load)
    assert contents(store) == before


def test_bulk_files_are_added_without_copying_cells(spark, scratch):
    store = CellTables(spark, f"{scratch}/store")
    store.create("t", ["f"])
    store.append(cells(spark, ("k", "f", "q", 1, "stored"), ("j", "f", "q", 2, "kept")), table="t")
    write_bulk(cells(spark, ("k", "f", "q", 1, "bulk"), ("j", "f", "q", 1, "older")), f"{scratch}/bulk")
    before = files(f"{scratch}/store/cells")
    assert store.add_bulk(f"{scratch}/bulk", "t") and store.add_bulk(f"{scratch}/bulk", "t") is None
    assert files(f"{scratch}/store/cells") == before
    for reader in (store, CellTables(spark, f"{scratch}/store")):
        assert {r["row_key"]: r["value"] for r in reader.scan("t").collect()} == {"k": "bulk", "j": "kept"}
        assert reader.versions("t").count() == 4
    write_bulk(cells(spark, ("k", "odd", "q", 1, "refused")), f"{scratch}/odd")
    with pytest.raises(TableError, match="odd"):
        store.add_bulk(f"{scratch}/odd", "t")
    store.drop("t")
    assert store.scan().count() == 0 and read_bulk(spark, f"{scratch}/bulk").count() == 2


def test_bulk_files_stay_within_the_ranges_of_their_table(spark, scratch):
    stored = spark.range(1000).select(F.format_string("k%03d", F.col("id") % 100).alias("row_key"))
    starts = key_range_starts(stored, 8)
    assert starts == [f"k{100 * i // 8:03d}" for i in range(8)]
    # One key holds a third of all cells; some keys lie before the first range.
    key = F.when(F.col("id") % 3 == 0, "k050").otherwise(F.format_string("%s%03d", F.when(F.col("id") % 7 == 0, "a").otherwise("k"), F.col("id") % 100))
    new = spark.range(3000).select(key.alias("row_key"), F.lit("f").alias("family"), F.lit("q").alias("qualifier"), F.col("id").alias("ts"), F.lit("v").alias("value"))
    write_bulk_by_range(new, f"{scratch}/bulk", starts, tasks=16)
    rows = spark.read.parquet(f"{scratch}/bulk").withColumn("file", F.input_file_name()).collect()
    assert len(rows) == 3000 and len({r["file"] for r in rows if r["row_key"] == "k050"}) == 2
    by_file = {}
    for r in rows:
        assert r["range_no"] == max([i for i, start in enumerate(starts) if start <= r["row_key"]], default=0)
        by_file.setdefault(r["file"], []).append((r["range_no"], r["row_key"]))
    for held in by_file.values():
        assert len({number for number, _ in held}) == 1 and held == sorted(held)
    with pytest.raises(Exception):
        write_bulk_by_range(new, f"{scratch}/bulk", starts)
    write_bulk_by_range(new, f"{scratch}/single", key_range_starts(stored.limit(0), 8))
    assert {r["range_no"] for r in spark.read.parquet(f"{scratch}/single").select("range_no").distinct().collect()} == {0}


def test_a_lookup_of_a_missing_key_reads_no_rows(spark, scratch):
    store = CellTables(spark, f"{scratch}/store")
    store.create("t", ["f"])
    new = spark.range(200_000).select(F.sha1(F.col("id").cast("string")).alias("row_key"), F.lit("f").alias("family"), F.lit("q").alias("qualifier"),
                                      F.lit(1).alias("ts"), F.lit("v").alias("value"))
    store.append(new, table="t")

    def rows_read(key: str) -> int:
        found = store.versions("t").filter(F.col("row_key") == key)
        found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return scan.metrics().apply("numOutputRows").value()

    assert rows_read("7" * 40) == 0
    assert rows_read(new.first()["row_key"]) > 0
