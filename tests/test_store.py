"""Table store: create, refuse, drop, load, copy, export and restore."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellar.tables import CellTables, TableError


@pytest.fixture
def populated(spark, scratch):
    store = CellTables(spark, f"{scratch}/store")
    store.create("src", ["cf"])
    store.create("dst", ["cf"])
    rows = spark.range(100).select(
        F.concat(F.lit("row"), F.col("id").cast("string")).alias("row_key"),
        F.lit("cf").alias("family"),
        F.lit("cq").alias("qualifier"),
        F.lit(1).cast("long").alias("ts"),
        F.lit("value").alias("value"),
    )
    store.append(rows, table="src")
    return store


def test_count_copy_export_restore_keep_every_row(spark, scratch, populated):
    store = populated
    assert store.count_rows("src").first()["row_count"] == 100
    store.copy("src", "dst")
    assert store.count_rows("dst").first()["row_count"] == 100
    store.export("src", f"{scratch}/dump")
    with pytest.raises(Exception):
        store.export("src", f"{scratch}/dump")
    store.create("restored", ["cf"])
    store.restore(f"{scratch}/dump", "restored")
    a = sorted(tuple(r) for r in store.scan("src").drop("table_name").collect())
    b = sorted(tuple(r) for r in store.scan("restored").drop("table_name").collect())
    assert a == b and len(a) == 100


def test_newest_version_wins_then_latest_load(spark, populated):
    store = populated
    newer = spark.createDataFrame([("row1", "cf", "cq", 2, "new"), ("row2", "cf", "cq", 0, "old")], "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING")
    store.append(newer, table="src")
    same_ts = spark.createDataFrame([("row3", "cf", "cq", 1, "later")], "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING")
    store.append(same_ts, table="src")
    cur = {r["row_key"]: r["value"] for r in store.get("src", ["row1", "row2", "row3", "row4"]).collect()}
    assert cur == {"row1": "new", "row2": "value", "row3": "later", "row4": "value"}


def test_create_refuses_existing_and_drop_frees_the_name(spark, populated):
    store = populated
    with pytest.raises(TableError):
        store.create("src", ["cf"])
    store.drop("src")
    assert not store.exists("src")
    store.create("src", ["cf", "other"])
    assert store.families("src") == ["cf", "other"]
    assert store.scan("src").count() == 0


def test_undeclared_family_writes_nothing(spark, populated):
    store = populated
    bad = spark.createDataFrame(
        [("k", "cf", "a", 1, "x"), ("k", "zz", "a", 1, "y")], "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"
    )
    with pytest.raises(Exception, match="Undeclared family"):
        store.append(bad, table="dst")
    assert store.scan("dst").count() == 0


def test_family_scan_reads_only_that_family(spark, scratch):
    store = CellTables(spark, f"{scratch}/fam")
    store.create("t", ["a", "b"])
    cells = spark.createDataFrame(
        [("k", "a", "x", 1, "1"), ("k", "b", "", 1, "2")], "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"
    )
    store.append(cells, table="t")
    assert [r["value"] for r in store.scan("t", family="a").collect()] == ["1"]
    assert [r["value"] for r in store.scan("t", columns=["b:"]).collect()] == ["2"]
    assert store.scan("t", columns=["a:x", "b:"]).count() == 2
    wide = store.scan("t", wide=True).first()["cells"]
    assert wide == {"a:x": "1", "b:": "2"}


def test_scan_shuffles_only_cells_with_several_versions(populated):
    populated.append(populated.versions("src").filter("row_key = 'row7'").select("row_key", "family", "qualifier", "ts").withColumn("value", F.lit("new")), table="src")
    current = populated.scan("src")
    assert {r["row_key"] for r in current.filter("value = 'new'").collect()} == {"row7"} and current.count() == 100
    assert "LeftAnti" in current._jdf.queryExecution().optimizedPlan().toString()
