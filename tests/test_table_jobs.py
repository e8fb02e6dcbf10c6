"""Every job over the input tables against its reference SQL, on normal and odd tables."""

from __future__ import annotations

import pytest

from cellar.plans import queries as Q
from cellar.plans import reference_sql as R
from compare import assert_same

CASES = {
    "parse_column_spec": R.PARSE_COLUMN_SPEC_SQL,
    "validate_load_specs": R.VALIDATE_LOAD_SPECS_SQL,
    "read_records": R.READ_RECORDS_SQL,
    "read_records_binary": R.READ_RECORDS_BINARY_SQL,
    "read_line_source": R.READ_LINE_SOURCE_SQL,
    "record_offsets": R.RECORD_OFFSETS_SQL,
    "split_fields": R.SPLIT_FIELDS_SQL,
    "classify_bad_records": R.CLASSIFY_BAD_RECORDS_SQL,
    "extract_row_key": R.EXTRACT_ROW_KEY_SQL,
    "skip_bad_records": R.SKIP_BAD_RECORDS_SQL,
    "fail_on_bad_records": R.FAIL_ON_BAD_RECORDS_SQL,
    "reject_report": R.REJECT_REPORT_SQL,
    "count_bad_records": R.COUNT_BAD_RECORDS_SQL,
    "bad_records_by_reason": R.BAD_RECORDS_BY_REASON_SQL,
    "repeated_keys_per_file": R.REPEATED_KEYS_PER_FILE_SQL,
    "unpivot_to_cells": R.UNPIVOT_TO_CELLS_SQL,
    "strip_value_prefix": R.STRIP_VALUE_PREFIX_SQL,
    "stamp_cell_versions": R.STAMP_CELL_VERSIONS_SQL,
    "assemble_row_mutations": R.ASSEMBLE_ROW_MUTATIONS_SQL,
    "map_columns_wide": R.MAP_COLUMNS_WIDE_SQL,
    "import_cells": R.IMPORT_CELLS_SQL,
    "import_change_set": R.IMPORT_CHANGE_SET_SQL,
    "import_job_counts": R.IMPORT_JOB_COUNTS_SQL,
    "import_upsert_table": R.IMPORT_UPSERT_TABLE_SQL,
    "scan_table_current": R.SCAN_TABLE_CURRENT_SQL,
    "scan_table_wide": R.SCAN_TABLE_WIDE_SQL,
    "scan_table_family": R.SCAN_TABLE_FAMILY_SQL,
    "get_rows_by_key": R.GET_ROWS_BY_KEY_SQL,
    "get_cell_value": R.GET_CELL_VALUE_SQL,
    "count_table_rows": R.COUNT_TABLE_ROWS_SQL,
    "import_then_count_rows": R.IMPORT_THEN_COUNT_ROWS_SQL,
    "import_then_lookup": R.IMPORT_THEN_LOOKUP_SQL,
    "wiki_revisions_wide": R.WIKI_REVISIONS_WIDE_SQL,
    "repeat_deliveries": R.REPEAT_DELIVERIES_SQL,
    "late_deliveries": R.LATE_DELIVERIES_SQL,
    "hot_row_keys": R.HOT_ROW_KEYS_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folders, name, which):
    folder = folders[which]
    df = getattr(Q, name)(spark, folder)
    assert_same(df, folder, CASES[name])
