"""Jobs that write (tables, bulk files, dumps, streams) against reference SQL, and estimate checks."""

from __future__ import annotations

import pytest

from cellar.plans import queries as Q
from cellar.plans import reference_sql as R
from cellar.plans import stored as S
from cellar.streaming import jobs as ST
from compare import assert_same, duck_rows

CASES = {
    "create_declared_tables": (S.create_declared_tables, R.CREATE_DECLARED_TABLES_SQL),
    "import_cells": (S.import_cells, R.IMPORT_CELLS_SQL),
    "import_upsert_table": (S.import_upsert_table, R.IMPORT_UPSERT_TABLE_SQL),
    "import_bulk_output": (S.import_bulk_output, R.IMPORT_BULK_OUTPUT_SQL),
    "bulk_output_read_back": (S.bulk_output_read_back, R.BULK_OUTPUT_READ_BACK_SQL),
    "import_strict": (S.import_strict, R.IMPORT_STRICT_SQL),
    "import_wiki_links": (S.import_wiki_links, R.IMPORT_WIKI_LINKS_SQL),
    "compact_tables": (S.compact_tables, R.COMPACT_TABLES_SQL),
    "load_bulk_output": (S.load_bulk_output, R.LOAD_BULK_OUTPUT_SQL),
    "undo_load": (S.undo_load, R.UNDO_LOAD_SQL),
    "bulk_output_by_range": (S.bulk_output_by_range, R.BULK_OUTPUT_BY_RANGE_SQL),
    "copy_table": (S.copy_table, R.COPY_TABLE_SQL),
    "export_table": (S.export_table, R.EXPORT_TABLE_SQL),
    "restore_table": (S.restore_table, R.RESTORE_TABLE_SQL),
    "import_stream_files": (ST.import_stream_files, R.IMPORT_UPSERT_TABLE_SQL),
    "import_restart_resume": (ST.import_restart_resume, R.IMPORT_UPSERT_TABLE_SQL),
    "stream_bad_record_counts": (ST.stream_bad_record_counts, R.COUNT_BAD_RECORDS_SQL),
    "stream_import_job_counts": (ST.stream_import_job_counts, R.IMPORT_JOB_COUNTS_SQL),
    "stream_reject_report": (ST.stream_reject_report, R.REJECT_REPORT_SQL),
    "stream_row_lookups": (ST.stream_row_lookups, R.GET_ROWS_BY_KEY_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_written_job_matches_reference_sql(spark, folders, name, which):
    job, sql = CASES[name]
    folder = folders[which]
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_row_estimates_within_two_percent(spark, folders, which):
    folder = folders[which]
    exact = {r["table_name"]: r["row_count"] for r in Q.count_table_rows(spark, folder).collect()}
    approx = {r["table_name"]: r["approx_rows"] for r in Q.approx_row_count(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for table, n in exact.items():
        assert abs(approx[table] - n) <= 0.02 * n, table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_split_points_cut_equal_ranges(spark, folders, which):
    folder = folders[which]
    splits = sorted((r["split_no"], r["split_key"]) for r in Q.bulk_region_split_points(spark, folder).collect())
    _, cells = duck_rows(folder, R.IMPORT_BULK_OUTPUT_SQL)
    keys = sorted(c[0].encode("utf-16-be").decode("utf-16-be") for c in cells)
    n = len(keys)
    assert [s for s, _ in splits] == list(range(1, 16))
    as_code_points = [k for _, k in splits]
    assert as_code_points == sorted(as_code_points)
    for no, key in splits:
        below = sum(1 for k in keys if k < key)
        upto = sum(1 for k in keys if k <= key)
        assert below - 0.01 * n <= no * n / 16 <= upto + 0.01 * n


def test_custom_mapper_keeps_policy_and_stamps(spark, folders):
    folder = folders["sf0.01"]
    cells = ST.import_with_custom_mapper(spark, folder)
    assert cells.filter("ts IS NULL").count() == 0
    failed = [r["file_id"] for r in Q.fail_on_bad_records(spark, folder).filter("failed").collect()]
    if failed:
        assert cells.filter(cells.file_id.isin(failed)).count() == 0
    labelled = cells.filter("table_name = 'sensor_kv'").select("qualifier").distinct().collect()
    assert {"x", "y"} <= {r["qualifier"] for r in labelled}


def test_mapper_counter_adds_mapper_rejects_to_parse_errors(spark, folders):
    from cellar.plans import loads as L
    from cellar.plans.loads import LoadTables
    from cellar.plans.mappers import labelled_fields, mapper_bad_counts

    t = LoadTables.read(spark, folders["odd"])
    parse = {r["spec_id"]: r["bad_records"] for r in L.count_bad_records(t).collect()}
    with_mapper = {r["spec_id"]: r["bad_records"] for r in mapper_bad_counts(t, labelled_fields).collect()}
    bulk = {r["spec_id"] for r in t.load_specs.filter("bulk_output IS NOT NULL").collect()}
    assert set(with_mapper) == set(parse)
    for spec_id, n in parse.items():
        if spec_id not in bulk:
            assert with_mapper[spec_id] >= n


def test_links_of_revisions_with_refused_records(spark, scratch):
    from datetime import datetime

    from cellar.plans.loads import LoadTables
    from cellar.plans.mappers import linked_titles
    from cellar.tables import CellTables

    # Made-up revisions: a page with repeated links, one without links, one without its editor, and a lone line.
    good = "REVISION 7 70 Oak_Tree 2026-02-01T00:00:00Z ann 5\nMAIN Elm  Ash Elm"
    bare = "REVISION 8 80 Ash 2026-02-01T00:00:00Z ann 5\nMAIN"
    refused = "REVISION 9 90 Elm 2026-02-01T00:00:00Z\nMAIN Oak_Tree"
    body, at = "\n\n".join([good, bare, refused, "lone"]), datetime(2026, 2, 1)
    t = LoadTables(
        spark.createDataFrame([(1, 1, "/in/a", body, at, at)], "file_id long, spec_id long, path string, body string, written_at timestamp_ntz, arrived_at timestamp_ntz"),
        spark.createDataFrame(
            [(1, "pages", "HBASE_ROW_KEY,m:main", "\n", "\n\n", " ", "skip", 5, None, "separator")],
            "spec_id long, target string, columns string, field_sep string, record_sep string, strip_until string, "
            "on_bad string, stamp_ts long, bulk_output string, source string",
        ),
        spark.createDataFrame([("pages", "m", at)], "table_name string, family string, created_at timestamp_ntz"),
    )
    store = CellTables(spark, f"{scratch}/tables")
    store.create_many(t.table_families)
    done = S.import_mapped_files(t, store, linked_titles)
    cells = {(r["record_no"], r["row_key"], r["family"], r["qualifier"], r["ts"], r["value"]) for r in store.versions().collect()}
    assert cells == {(0, "Oak_Tree", "m", "Elm", 5, "70"), (0, "Oak_Tree", "m", "Ash", 5, "70")}
    assert [tuple(r) for r in done.bad_records.collect()] == [(1, 2)]
    start = len(good) + len(bare) + 4
    assert sorted(tuple(r) for r in done.rejects.collect()) == [
        (1, "/in/a", 2, start, start + len(refused) + 2, "No revision line", refused),
        (1, "/in/a", 3, start + len(refused) + 2, len(body), "No delimiter", "lone"),
    ]
