"""Streaming imports survive restarts and a failed micro-batch, applying each file once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellar.plans import loads as L
from cellar.plans.loads import LoadTables
from cellar.streaming import jobs as ST
from compare import normalize


def land(spark, t: LoadTables, folder: str, file_ids: list[int]) -> None:
    """Deliver some files into a landing folder, one Parquet file each, as a producer would."""
    for fid in file_ids:
        t.text_files.filter(F.col("file_id") == fid).coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(spark, folders):
    return LoadTables.read(spark, folders["sf0.001"])


def test_stream_with_restarts_and_a_failed_batch_equals_batch_upsert(spark, scratch, inputs):
    t = inputs
    ids = sorted(r["file_id"] for r in t.text_files.select("file_id").collect())
    landing, root = f"{scratch}/landing", f"{scratch}/run"
    from cellar.plans.stored import stored_tables

    store = stored_tables(spark, t, f"{root}/tables")
    checkpoint = f"{root}/checkpoint"

    land(spark, t, landing, ids[: len(ids) // 2])
    ST._await(ST.start_import(ST.delivered_files(spark, landing, 2), t, store, checkpoint))

    # More files land; the next run fails inside a batch (made-up failure for the test).
    land(spark, t, landing, ids[len(ids) // 2 :])
    poisoned = ST.delivered_files(spark, landing, 2).withColumn(
        "body", F.when(F.col("file_id") == ids[-1], F.raise_error(F.lit("simulated crash"))).otherwise(F.col("body"))
    )
    with pytest.raises(Exception):
        ST._await(ST.start_import(poisoned, t, store, checkpoint))

    # Restart twice: the unfinished batch is redone, nothing is applied twice.
    for _ in range(2):
        ST._await(ST.start_import(ST.delivered_files(spark, landing, 2), t, store, checkpoint))

    expected = L.import_upsert_table(t)
    assert rows(store.scan()) == rows(expected)
    streamed = store.versions().filter(F.col("load_id") > 10_000_000)
    assert streamed.count() == L.import_cells(t).count()


def test_stream_counters_and_rejects_match_batch(spark, scratch, inputs):
    t = inputs
    landing = f"{scratch}/landing"
    land(spark, t, landing, [r["file_id"] for r in t.text_files.select("file_id").collect()])
    ST._await(ST.start_job_counts(ST.delivered_files(spark, landing, 3), t, f"{scratch}/counts", f"{scratch}/ck1"))
    assert rows(ST.read_job_counts(spark, f"{scratch}/counts")) == rows(L.import_job_counts(t))
    assert rows(ST.read_bad_record_counts(spark, f"{scratch}/counts", t)) == rows(L.count_bad_records(t))
    ST._await(ST.start_reject_report(ST.delivered_files(spark, landing, 3), t, f"{scratch}/rejects", f"{scratch}/ck2"))
    assert rows(ST.read_reject_report(spark, f"{scratch}/rejects")) == rows(L.reject_report(t))


def test_text_files_landing_in_a_folder_are_imported_once(spark, scratch):
    from pathlib import Path

    from cellar.tables import CellTables

    landing = Path(scratch) / "landing"
    landing.mkdir()
    # Made-up deliveries; the second strict file holds a record without a delimiter.
    (landing / "a.dat").write_text("k1$one#k2$two#")
    (landing / "b.dat").write_text("k3$three#broken")
    store = CellTables(spark, f"{scratch}/store")
    store.create("t", ["cf"])

    def run():
        ST._await(
            ST.start_text_import(
                spark, str(landing), "HBASE_ROW_KEY,cf:q", store, "t", f"{scratch}/ck",
                field_sep="$", record_sep="#", on_bad="fail", ts=5,
            )
        )

    run()
    assert {(r["row_key"], r["value"], r["ts"]) for r in store.scan("t").collect()} == {("k1", "one", 5), ("k2", "two", 5)}
    (landing / "c.dat").write_text("k1$newer")
    run()
    run()
    current = {r["row_key"]: r["value"] for r in store.scan("t").collect()}
    assert current == {"k1": "newer", "k2": "two"}
    assert store.versions("t").count() == 3


def test_landed_bytes_are_kept_and_bad_records_reported(spark, scratch):
    from pathlib import Path

    from pyspark.sql import functions as F

    from cellar.tables import CellTables

    landing = Path(scratch) / "landing"
    landing.mkdir()
    # Made-up deliveries, named by time and number, with bytes that are not UTF-8.
    (landing / "7000-2.dat").write_bytes(b"k\xfe$new\xff#lone#")
    (landing / "7000-1.dat").write_bytes(b"k\xfe$old#")
    store = CellTables(spark, f"{scratch}/store")
    store.create("t", ["cf"])
    spec, seps = "HBASE_ROW_KEY,cf:q", {"field_sep": "$", "record_sep": "#"}
    arrival, number = (F.regexp_extract("path", r"(\d+)-(\d+)\.dat$", k) for k in (1, 2))
    for _ in range(2):
        ST._await(ST.start_text_import(
            spark, str(landing), spec, store, "t", f"{scratch}/ck", arrival=arrival, number=number, **seps
        ))
        ST._await(ST.start_text_rejects(spark, str(landing), spec, f"{scratch}/bad", f"{scratch}/ck-bad", **seps))
    row = store.scan("t").select(F.col("row_key").cast("binary"), "ts", F.col("value").cast("binary")).collect()
    assert [(bytes(r[0]), r[1], bytes(r[2])) for r in row] == [(b"k\xfe", 7, b"new\xff")]
    assert store.versions("t").count() == 2
    assert [tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/bad").collect()] == [(1, "No delimiter", "lone")]


@pytest.mark.parametrize("stop_after", [None, 1])
def test_bad_records_are_counted_and_reported_while_files_are_imported(spark, scratch, folders, inputs, stop_after):
    cells = ST.stream_and_upsert(spark, folders["sf0.001"], f"{scratch}/run", stop_after)
    assert rows(cells) == rows(L.import_upsert_table(inputs))
    assert rows(ST.read_bad_record_counts(spark, f"{scratch}/run/counts", inputs)) == rows(L.count_bad_records(inputs))
    assert rows(ST.read_reject_report(spark, f"{scratch}/run/rejects")) == rows(L.reject_report(inputs))


def test_landed_files_are_bounded_in_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(ST, "LANDED_BYTES", 1000)
    rows = [(k, k, "x" * 100) for k in range(200)]
    ST.land_files(spark.createDataFrame(rows, "file_id long, arrived_at long, body string"), f"{scratch}/landing")
    landed = spark.read.parquet(f"{scratch}/landing")
    sizes = [r["count"] for r in landed.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 200 and max(sizes) <= 30


def test_no_stream_is_stopped_before_its_first_batch():
    class Stream:
        isActive = True

        def __init__(self, slow):
            self.asked, self.slow, self.done = 0, slow, None

        @property
        def recentProgress(self):
            self.asked += 1
            return ["batch"] * (self.asked > self.slow)

        def stop(self):
            self.done = self.asked > self.slow

        def exception(self):
            return None

    streams = [Stream(0), Stream(3)]
    ST.stop_after_batches(streams, 1)
    assert all(s.done for s in streams)
