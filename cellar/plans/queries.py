"""Named jobs over a folder of input tables, each ``(spark, folder) -> DataFrame``.

These are the entry points a scheduler calls: each reads the loader's input
tables from ``folder`` and returns the lazily planned result.  The logic
lives in ``cellar.plans.loads`` and ``cellar.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import versions as V
from cellar.plans import loads as L
from cellar.plans.loads import LoadTables

# The revision table's wide columns: the qualifiers of family ``m``, in
# record order after the key line.
REVISION_QUALIFIERS = (
    "cat",
    "im",
    "main",
    "talk",
    "us",
    "us_talk",
    "oth",
    "exter",
    "templ",
    "comm",
    "minor",
    "textdata",
)


def _t(spark: SparkSession, folder: str) -> LoadTables:
    return LoadTables.read(spark, folder)


def parse_column_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Each setting's column spec as ordered entries: key flag, family, qualifier."""
    return L.parse_column_spec(_t(spark, folder))


def validate_load_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Check every setting before any file is read; the first failing check is the reason."""
    return L.validate_load_specs(_t(spark, folder))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every file read by the separator source."""
    return L.separator_records(_t(spark, folder))


def read_records_binary(spark: SparkSession, folder: str) -> DataFrame:
    """The same records as exact bytes."""
    return L.separator_records(_t(spark, folder), binary=True)


def read_line_source(spark: SparkSession, folder: str) -> DataFrame:
    """Records of files whose setting names the plain line source."""
    return L.line_records(_t(spark, folder))


def record_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Byte range of each record in its file, including its ending separator or break."""
    return L.record_offsets(_t(spark, folder))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each record split into positional fields on its setting's literal field separator."""
    return L.field_split(_t(spark, folder))


def classify_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record of a valid setting, good or with the reason it is bad."""
    return L.classify_bad_records(_t(spark, folder))


def extract_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """The row key of each good record, unmodified."""
    return L.extract_row_key(_t(spark, folder))


def map_columns_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Two-value key/value records (setting 3) as wide columns, absent apart from empty."""
    return L.map_columns_wide(_t(spark, folder))


def strip_value_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Values of labelled settings with the label stripped through the first marker."""
    return L.strip_value_prefix(_t(spark, folder))


def unpivot_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One cell per present value field of each good record."""
    return L.unpivot_to_cells(_t(spark, folder))


def stamp_cell_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The version every cell of a file gets."""
    return L.stamp_cell_versions(_t(spark, folder))


def assemble_row_mutations(spark: SparkSession, folder: str) -> DataFrame:
    """One keyed row per good record with its cells nested; equal keys stay apart."""
    return L.assemble_row_mutations(_t(spark, folder))


def skip_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Good records of skip-mode settings; bad ones dropped whole."""
    return L.skip_bad_records(_t(spark, folder))


def fail_on_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per strict file: does its load fail, and on which record."""
    return L.fail_on_bad_records(_t(spark, folder))


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every skipped bad record with file, byte range, reason and text."""
    return L.reject_report(_t(spark, folder))


def count_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Bad-record counter per skip-mode setting."""
    return L.count_bad_records(_t(spark, folder))


def bad_records_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Bad records per setting and reason."""
    return L.bad_records_by_reason(_t(spark, folder))


def repeated_keys_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys carried by several good records of one load."""
    return L.repeated_keys_per_file(_t(spark, folder))


def import_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell the import job writes into table-loading settings' targets."""
    return L.import_cells(_t(spark, folder))


def import_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose current value the import changes, for jobs that follow the tables."""
    return L.import_change_set(_t(spark, folder))


def import_job_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: records, good and bad records, cells written."""
    return L.import_job_counts(_t(spark, folder))


def import_upsert_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tables after applying every import load: current value per cell."""
    return L.import_upsert_table(_t(spark, folder))


def scan_table_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every stored cell, long form."""
    return L.scan_table_current(_t(spark, folder))


def scan_table_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored row key with a map of its current columns."""
    return V.wide_rows(L.scan_table_current(_t(spark, folder)))


def scan_table_family(spark: SparkSession, folder: str, table: str = "sensor_kv", family: str = "a") -> DataFrame:
    """Current cells of one family of one table; the filter reaches the Parquet scan."""
    t = _t(spark, folder)
    cells = t.table_cells.filter((F.col("table_name") == table) & (F.col("family") == family))
    return V.current_cells(cells, order=L.STORED_ORDER).select("row_key", "qualifier", "ts", "value")


def get_rows_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Batch key lookups against the stored tables; versions resolved only for requested rows."""
    t = _t(spark, folder)
    cells = V.restrict_to_keys(t.table_cells, t.row_lookups)
    return V.lookup_cells(V.current_cells(cells, order=L.STORED_ORDER, gathered=True), t.row_lookups)


def get_cell_value(spark: SparkSession, folder: str) -> DataFrame:
    """Single-cell lookups: current value or NULL."""
    t = _t(spark, folder)
    wanted = t.row_lookups.filter(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    cells = V.restrict_to_keys(t.table_cells, wanted, on=V.CELL_KEY)
    return V.lookup_values(V.current_cells(cells, order=L.STORED_ORDER, gathered=True), t.row_lookups)


def count_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct row keys per stored table."""
    return V.count_rows(_t(spark, folder).table_cells)


def approx_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct row keys per stored table, within 2%."""
    return V.approx_count_rows(_t(spark, folder).table_cells)


def import_then_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per table after every import load is applied."""
    return V.count_rows(L.import_upsert_table(_t(spark, folder)))


def import_then_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Key lookups answered against the tables after every import load."""
    t = _t(spark, folder)
    versions = V.restrict_to_keys(L.versioned(t), t.row_lookups)
    return V.lookup_cells(V.current_cells(versions, order=L.UPSERT_ORDER, gathered=True), t.row_lookups)


def wiki_revisions_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The revisions table after import, one wide row per revision."""
    t = _t(spark, folder)
    versions = L.versioned(t).filter(F.col("table_name") == "revisions")
    current = V.current_cells(versions, order=L.UPSERT_ORDER)
    return V.pivot_family(current, "m", REVISION_QUALIFIERS)


def bulk_region_split_points(spark: SparkSession, folder: str, ranges: int = 16) -> DataFrame:
    """Row keys cutting the bulk-output cells into ranges of about equal size."""
    cells = L.loaded_cells(_t(spark, folder), bulk=True)
    return V.key_split_points(cells, ranges)


def repeat_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Retried copies of delivered files and how long after the first they came."""
    return L.repeat_deliveries(_t(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed more than a day after they were written."""
    return L.late_deliveries(_t(spark, folder))


def hot_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys holding at least 1% of their table's stored versions."""
    return L.hot_row_keys(_t(spark, folder))
