"""Jobs that write: the import job into a table store, bulk output, copies and dumps.

``import_files`` is the whole import job: settings are checked first and
invalid ones are left out before any file is read; each delivered file is
one load; skip-mode files write their good records, strict files write all
or nothing; bulk settings write key-sorted files instead of touching a table.
It returns per-load counts, the reject report and the failed strict loads as
DataFrames.

The ``(spark, folder)`` functions at the end run these jobs on the input
tables of ``folder`` inside a fresh folder under the session's checkpoint
root, and read the outcome back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.workspace import fresh_folder
from cellar.operators.mapping import Mapper
from cellar.operators.versions import current_cells, key_range_starts, undone_cells
from cellar.plans import loads as L
from cellar.plans.loads import LoadTables
from cellar.plans.mappers import import_with_mapper, linked_titles, mapper_bad_counts, mapper_reject_report
from cellar.tables import BULK_SCHEMA, CELL_COLS, CellTables, read_bulk, read_dump, write_bulk, write_bulk_by_range

BULK_ORDER = ("ts", "arrival", "file_id", "record_no", "value")


@dataclass(frozen=True)
class ImportResult:
    load_id: int
    counts: DataFrame
    rejects: DataFrame
    #: Strict files that wrote nothing, each with its path, first bad record and error.
    failures: DataFrame
    refused_specs: DataFrame
    bulk_folders: list[str]


def bulk_folder(bulk_root: str, bulk_output: str) -> str:
    """Where a setting's ``bulk_output`` lands, under ``bulk_root``."""
    return f"{bulk_root.rstrip('/')}/{bulk_output.lstrip('/')}"


def write_bulk_outputs(
    t: LoadTables, bulk_root: str, write: Callable[[DataFrame, str, str], None] = lambda cells, path, target: write_bulk(cells, path)
) -> dict[str, str]:
    """Write the cells of every bulk setting as sorted files; each folder with the table it is for.

    ``write`` gets the cells, the folder and the table.
    """
    cells, folders = L.loaded_cells(t, bulk=True), {}
    # Settings are configuration: a handful of names.
    settings = t.valid_specs().filter(F.col("bulk_output").isNotNull()).select("bulk_output", "target").distinct()
    for output, target in settings.collect():
        path = bulk_folder(bulk_root, f"{output}/{target}")
        part = cells.filter((F.col("bulk_output") == output) & (F.col("table_name") == target))
        write(part.select(*CELL_COLS, "arrival", "file_id", "record_no"), path, target)
        folders[path] = target
    return folders


def import_files(t: LoadTables, store: CellTables, bulk_root: str | None = None) -> ImportResult:
    """Run the import job for every delivered file of ``t`` into ``store``.

    All table loads of one run share one ``load_id``; inside it files are
    ordered by arrival then ``file_id`` and records by position, so a later
    file or record wins a tie on ``ts``.
    """
    load_id = store.next_load_id()
    cells = L.loaded_cells(t)
    load = F.lit(load_id).cast("long").alias("load_id")
    store.append(cells.select("table_name", *CELL_COLS, load, "arrival", "file_id", "record_no"), load_id=load_id)
    folders = [] if bulk_root is None else list(write_bulk_outputs(t, bulk_root))
    checked = t.checked_specs()
    return ImportResult(
        load_id=load_id,
        counts=L.import_job_counts(t),
        rejects=L.reject_report(t),
        failures=L.fail_on_bad_records(t).filter("failed").drop("failed").join(t.text_files.select("file_id", "path"), "file_id"),
        refused_specs=checked.filter(~F.col("valid")).select("spec_id", "reason"),
        bulk_folders=folders,
    )


@dataclass(frozen=True)
class MappedImport:
    load_id: int
    #: Bad records of every skip-mode setting, those the mapper refused among them.
    bad_records: DataFrame
    rejects: DataFrame


def import_mapped_files(t: LoadTables, store: CellTables, mapper: Mapper) -> MappedImport:
    """Run the import job into ``store`` with ``mapper`` in place of the record-to-cells step."""
    load_id = store.next_load_id()
    load = F.lit(load_id).cast("long").alias("load_id")
    store.append(import_with_mapper(t, mapper).select("*", load), load_id=load_id)
    return MappedImport(load_id, mapper_bad_counts(t, mapper), mapper_reject_report(t, mapper))


def stored_tables(spark: SparkSession, t: LoadTables, root: str) -> CellTables:
    """A store holding the declared tables and the stored versions of ``t.table_cells``.

    The versions are read where they lie and keep their ``load_id``, so later
    loads order after them.  New cells need a declared family, also where
    stored versions use others.
    """
    store = CellTables(spark, root)
    store.create_many(t.table_families)
    if t.table_cells is not None:
        store.attach(t.table_cells)
    return store


def _bulk_cells(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Every cell in the bulk folders (none when no bulk setting wrote any)."""
    if not folders:
        return spark.createDataFrame([], BULK_SCHEMA)
    return read_bulk(spark, *folders)


# ---------------------------------------------------------------- jobs over a folder


def _t(spark: SparkSession, folder: str) -> LoadTables:
    return LoadTables.read(spark, folder)


def create_declared_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create every declared table, empty, and list each with its sorted families."""
    store = CellTables(spark, fresh_folder(spark, "tables"))
    store.create_many(_t(spark, folder).table_families)
    return store.tables()


def import_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Run the import job into freshly created tables and read back every written cell."""
    t = _t(spark, folder)
    store = CellTables(spark, fresh_folder(spark, "import"))
    store.create_many(t.table_families)
    result = import_files(t, store)
    written = store.versions().filter(F.col("load_id") == result.load_id)
    return written.select(
        "table_name", "file_id", "record_no", "row_key", "family", "qualifier", "ts", "value"
    )


def import_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Run the import job for strict files alone and read back what they wrote: all of a clean file, none of a failed one."""
    t = _t(spark, folder)
    strict = t.load_specs.filter(F.col("on_bad") == L.FAIL)
    t = t.with_files(t.text_files.join(strict, "spec_id", "left_semi"))
    store = CellTables(spark, fresh_folder(spark, "strict"))
    store.create_many(t.table_families)
    import_files(t, store)
    return store.versions().select("file_id", "record_no", "row_key", "family", "qualifier", "ts", "value")


def import_wiki_links(spark: SparkSession, folder: str, spec_id: int = 1) -> DataFrame:
    """Import the links between wiki pages from the revision files of one setting, and read back every written cell."""
    t = _t(spark, folder)
    t = t.with_files(t.text_files.filter(F.col("spec_id") == spec_id))
    store = CellTables(spark, fresh_folder(spark, "links"))
    store.create_many(t.table_families)
    import_mapped_files(t, store, linked_titles)
    return store.versions().select("file_id", "record_no", "row_key", "family", "qualifier", "ts", "value")


def compact_tables(spark: SparkSession, folder: str, versions: int = 3) -> DataFrame:
    """Compact the stored tables to the newest versions of each cell, and read all that is left."""
    t = _t(spark, folder)
    store = stored_tables(spark, t, fresh_folder(spark, "compact"))
    store.compact(versions)
    return store.versions().select("table_name", *CELL_COLS)


def undo_load(spark: SparkSession, folder: str, load_id: int | None = None) -> DataFrame:
    """Take a load out of the stored tables (default: the one that wrote most rows); the cells whose current value changes."""
    t = _t(spark, folder)
    if load_id is None:
        largest = t.table_cells.groupBy("load_id").count().orderBy(F.desc("count"), F.desc("load_id")).first()
        load_id = largest["load_id"] if largest else 0
    store = stored_tables(spark, t, fresh_folder(spark, "undo"))
    changed = undone_cells(store.versions(), load_id)
    store.remove_load(load_id)
    return changed


def bulk_output_by_range(spark: SparkSession, folder: str, ranges: int = 8) -> DataFrame:
    """Write bulk settings' cells cut at the key ranges of their tables, and read every cell back with its range.

    A table's ranges hold equally many of the row keys it has by now.
    """
    t = _t(spark, folder)

    def write(cells: DataFrame, path: str, target: str) -> None:
        stored = t.table_cells.filter(F.col("table_name") == target)
        write_bulk_by_range(cells, path, key_range_starts(stored, ranges))

    folders = list(write_bulk_outputs(t, fresh_folder(spark, "bulk-ranges"), write))
    schema = f"{BULK_SCHEMA}, range_no INT"
    cells = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return cells.select("range_no", *CELL_COLS)


def load_bulk_output(spark: SparkSession, folder: str) -> DataFrame:
    """Add the written bulk files to the tables they are for, as they are, and scan those tables."""
    t = _t(spark, folder)
    root = fresh_folder(spark, "bulk-load")
    store = stored_tables(spark, t, f"{root}/tables")
    folders = write_bulk_outputs(t, f"{root}/bulk")
    for path, target in folders.items():
        store.add_bulk(path, target)
    return store.scan().filter(F.col("table_name").isin(sorted(set(folders.values()))))


def import_upsert_table(spark: SparkSession, folder: str) -> DataFrame:
    """Import every file on top of the stored tables and scan the current cells."""
    t = _t(spark, folder)
    store = stored_tables(spark, t, fresh_folder(spark, "upsert"))
    import_files(t, store)
    return store.scan()


def import_bulk_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write bulk settings' cells as sorted files and read every written cell back."""
    t = _t(spark, folder)
    folders = list(write_bulk_outputs(t, fresh_folder(spark, "bulk")))
    return _bulk_cells(spark, folders).select(*CELL_COLS)


def bulk_output_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Current value per cell of the bulk-written files."""
    t = _t(spark, folder)
    folders = list(write_bulk_outputs(t, fresh_folder(spark, "bulk")))
    back = _bulk_cells(spark, folders)
    current = current_cells(back, keys=("row_key", "family", "qualifier"), order=BULK_ORDER)
    return current.select(*CELL_COLS)


def copy_table(spark: SparkSession, folder: str, src: str = "kv_hash", dst: str = "kv_hash_copy") -> DataFrame:
    """Copy one stored table into another existing table and scan the copy.

    The target first gets every family that the source's cells use, so none is refused or lost.
    """
    t = _t(spark, folder)
    store = stored_tables(spark, t, fresh_folder(spark, "copy"))
    for table in (src, dst):
        store.add_families(table, store.held_families(src))
    store.copy(src, dst)
    return store.scan(dst).select("table_name", *CELL_COLS)


def export_table(spark: SparkSession, folder: str, name: str = "revisions") -> DataFrame:
    """Export a stored table with all its versions and return the dump's rows."""
    t = _t(spark, folder)
    root = fresh_folder(spark, "export")
    store = stored_tables(spark, t, f"{root}/tables")
    store.export(name, f"{root}/dump")
    return read_dump(spark, f"{root}/dump")


def restore_table(
    spark: SparkSession, folder: str, name: str = "revisions", target: str = "revisions_restored"
) -> DataFrame:
    """Export a stored table, restore the dump into another existing table, and scan it.

    The target first gets every family that the dump holds.
    """
    t = _t(spark, folder)
    root = fresh_folder(spark, "restore")
    store = stored_tables(spark, t, f"{root}/tables")
    store.export(name, f"{root}/dump")
    held = read_dump(spark, f"{root}/dump").select("family").distinct().collect()
    store.add_families(target, [r["family"] for r in held])
    store.restore(f"{root}/dump", target)
    return store.scan(target).select("table_name", *CELL_COLS)
