"""Plan shapes that keep jobs cheap at scale: no needless shuffles, filters at the scan."""

from __future__ import annotations

import contextlib
import io

from cellar.functions.joins import fits_broadcast
from cellar.plans import loads as L
from cellar.plans import queries as Q
from cellar.plans.loads import LoadTables
from cellar.tables import CellTables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_import_cells_need_no_hash_shuffle(spark, folders):
    text = plan(L.import_cells(LoadTables.read(spark, folders["sf0.01"])))
    assert "hashpartitioning" not in text.split("InMemoryRelation")[0]
    assert "BroadcastHashJoin" in text


def test_family_scan_filters_reach_parquet(spark, folders):
    text = plan(Q.scan_table_family(spark, folders["sf0.01"]))
    assert "PushedFilters: [IsNotNull(table_name), IsNotNull(family), EqualTo(table_name,sensor_kv), EqualTo(family,a)]" in text


def test_version_resolution_merges_before_the_shuffle(spark, folders):
    text = plan(Q.scan_table_current(spark, folders["sf0.01"]))
    assert "partial_max" in text


def test_lookups_restrict_rows_before_resolving(spark, folders):
    text = plan(Q.get_rows_by_key(spark, folders["sf0.01"]))
    semi = text.index("LeftSemi")
    partial = text.index("partial_max")
    assert partial < semi  # printed top-down: the semi-join sits below the partial aggregate


def test_store_reads_prune_table_and_family_folders(spark, scratch):
    store = CellTables(spark, f"{scratch}/store")
    store.create("t", ["a", "b"])
    store.create("u", ["a"])
    cells = spark.createDataFrame([("k", "a", "x", 1, "v")], "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING")
    store.append(cells, table="t")
    store.append(cells, table="u")
    text = plan(store.scan("t", family="a"))
    assert "PartitionFilters: [isnotnull(table_uid" in text and "(family" in text


def test_offsets_shuffle_only_narrow_columns(spark, folders):
    text = plan(Q.record_offsets(spark, folders["sf0.01"]))
    exchange = [line for line in text.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchange) == 1
    assert "value" not in exchange[0].split("[", 1)[0]


def test_broadcast_sides_are_measured_in_bytes(spark):
    rows = spark.createDataFrame([("k" * 1000, None), (None, 1)], "row_key STRING, n INT")
    assert fits_broadcast(rows, 1100) and not fits_broadcast(rows, 1000) and fits_broadcast(rows.limit(0), 0)
