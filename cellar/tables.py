"""Versioned wide-column tables kept as Parquet, and key-sorted bulk files.

A ``CellTables`` store lives under one folder:

* ``catalog/``: one row per declared family per table generation, plus drop
  markers.  Creating a table appends its families under a fresh generation
  id; dropping appends a marker, after which the table's cells are no longer
  reachable and the name can be created again.
* ``cells/``: every written version, partitioned by ``table_uid`` (the
  generation) and ``family``, so reading one table or one family prunes
  directories instead of scanning.
* ``bulk/``: which folders of bulk files belong to which table.  They are read
  where they lie.

Each stored version keeps its place in write order: ``load_id`` (one per
load, larger is later), then ``arrival``, ``file_id`` and ``record_no`` for
loads made of several files.  Reads resolve the current value per cell with
``operators.versions.current_cells``: greatest ``ts`` first, then write order,
then the greater value.

Writes go through Spark's commit protocol: a failed job (for example a strict
load that meets a bad record, or a cell of an undeclared family) leaves no
rows behind.  One writer per store is assumed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.joins import BROADCAST_BYTES
from cellar.operators.versions import current_cells, current_of_single, group_cells, newest_versions, wide_rows

CATALOG_SCHEMA = (
    "table_name STRING, family STRING, created_at TIMESTAMP, table_uid STRING, dropped BOOLEAN, event_us BIGINT"
)
CELLS_SCHEMA = (
    "row_key STRING, qualifier STRING, ts BIGINT, value STRING, load_id BIGINT, arrival BIGINT, "
    "file_id BIGINT, record_no INT, table_uid STRING, family STRING"
)
WRITE_ORDER = ("ts", "load_id", "arrival", "file_id", "record_no", "value")
BULK_SCHEMA = (
    "row_key STRING, qualifier STRING, ts BIGINT, value STRING, arrival BIGINT, file_id BIGINT, record_no INT, "
    "family STRING"
)
CELL_COLS = ["row_key", "family", "qualifier", "ts", "value"]
ORDER_COLS = ["load_id", "arrival", "file_id", "record_no"]
BULK_CATALOG_SCHEMA = "table_uid STRING, path STRING, load_id BIGINT"
DUMP_SCHEMA = "row_key STRING, qualifier STRING, ts BIGINT, value STRING, family STRING"


#: Output files that a task may write side by side; for more folders it sorts its rows by folder.
OPEN_FILES = 32


@contextmanager
def open_files(spark: SparkSession) -> Iterator[None]:
    """Have the writes inside keep one file open per folder, instead of sorting all rows by folder."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, "0")
    spark.conf.set(key, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


class TableError(ValueError):
    """A table operation that the store refuses."""


def _now_us() -> int:
    return time.time_ns() // 1000


def with_write_order(
    cells: DataFrame,
    load_id: int | Column,
    arrival: Column | None = None,
    file_id: Column | None = None,
    record_no: Column | None = None,
) -> DataFrame:
    """Attach write-order columns to cells about to be stored."""
    lit0 = F.lit(0).cast("long")
    return cells.select(
        *[c for c in cells.columns if c not in ORDER_COLS],
        (load_id if isinstance(load_id, Column) else F.lit(load_id)).cast("long").alias("load_id"),
        (arrival if arrival is not None else lit0).cast("long").alias("arrival"),
        (file_id if file_id is not None else lit0).cast("long").alias("file_id"),
        (record_no if record_no is not None else F.lit(0)).cast("int").alias("record_no"),
    )


class CellTables:
    """A folder of versioned cell tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._live: list | None = None
        self._sinks: list[str] | None = None
        self._attached: list[DataFrame] = []
        self._last_load: int | None = None
        self._created: set[str] = set()
        self._bulk: list | None = None

    # ------------------------------------------------------------ catalog

    @property
    def _catalog_path(self) -> str:
        return f"{self.root}/catalog"

    @property
    def _cells_path(self) -> str:
        return f"{self.root}/cells"

    def _read_or_empty(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as exc:  # nothing written there yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def _catalog_events(self) -> DataFrame:
        return self._read_or_empty(self._catalog_path, CATALOG_SCHEMA)

    def catalog(self) -> DataFrame:
        """Live tables: ``table_name``, ``table_uid``, ``family``, ``created_at``.

        A table's latest catalog event decides: a creation makes its
        generation live, a drop marker hides it.
        """
        events = self._catalog_events()
        latest = events.groupBy("table_name").agg(
            F.max_by(F.struct("table_uid", "dropped"), "event_us").alias("_last")
        )
        live = latest.filter(~F.col("_last.dropped")).select("table_name", F.col("_last.table_uid").alias("table_uid"))
        created = events.filter(~F.col("dropped"))
        return created.join(live, ["table_name", "table_uid"], "left_semi").select(
            "table_name", "table_uid", "family", "created_at"
        )

    def tables(self) -> DataFrame:
        """One row per live table with its declared families, sorted."""
        return self.catalog().groupBy("table_name").agg(F.array_sort(F.collect_set("family")).alias("families"))

    def _live_rows(self) -> list:
        """Live catalog rows, read once per store and refreshed after this store's own changes.

        The catalog is metadata, one row per declared family, so it is read
        to the driver like any table definition.
        """
        if self._live is None:
            self._live = self.catalog().select("table_name", "table_uid", "family").collect()
        return self._live

    def _entry(self, name: str) -> tuple[str, list[str]] | None:
        rows = [r for r in self._live_rows() if r["table_name"] == name]
        if not rows:
            return None
        return rows[0]["table_uid"], sorted({r["family"] for r in rows})

    def exists(self, name: str) -> bool:
        return self._entry(name) is not None

    def families(self, name: str) -> list[str]:
        entry = self._entry(name)
        if entry is None:
            raise TableError(f"Unknown table: {name}")
        return entry[1]

    def create(self, name: str, families: Sequence[str]) -> None:
        """Create an empty table with its declared families; refuse an existing name."""
        self.create_many(self.spark.createDataFrame([(name, f) for f in families], "table_name STRING, family STRING"))

    def create_many(self, declared: DataFrame) -> None:
        """Create every table of ``declared`` (``table_name``, ``family``) in one write.

        Refuses, before writing anything, when any of them already exists or
        declares no family.
        """
        declared = declared.select("table_name", "family").distinct()
        existing = self.catalog().select("table_name").distinct()
        clash = declared.join(existing, "table_name", "left_semi").select("table_name").distinct().limit(5).collect()
        if clash:
            raise TableError(f"Table already exists: {', '.join(r['table_name'] for r in clash)}")
        if declared.filter(F.col("family").isNull() | (F.col("family") == "")).limit(1).count():
            raise TableError("Empty family")
        now = _now_us()
        generation = uuid.uuid4().hex[:12]
        uid = F.concat(F.col("table_name"), F.lit("-"), F.lit(generation))
        rows = declared.select(
            "table_name",
            "family",
            F.current_timestamp().alias("created_at"),
            uid.alias("table_uid"),
            F.lit(False).alias("dropped"),
            F.lit(now).cast("long").alias("event_us"),
        )
        rows.write.mode("append").parquet(self._catalog_path)
        self._created.add(generation)
        self._live = None

    def add_families(self, name: str, families: Sequence[str]) -> None:
        """Declare further families on an existing table; those it has already are left alone."""
        new = sorted(set(families) - set(self.families(name)))
        if new:
            uid, _ = self._entry(name)
            created = F.current_timestamp().alias("created_at")
            rows = self.spark.createDataFrame([(name, f, uid, False, _now_us()) for f in new],
                                              "table_name STRING, family STRING, table_uid STRING, dropped BOOLEAN, event_us BIGINT")
            rows.select("table_name", "family", created, "table_uid", "dropped", "event_us").write.mode("append").parquet(
                self._catalog_path
            )
            self._live = None

    def attach(self, cells: DataFrame) -> None:
        """Read existing versions where they lie, as part of this store's tables.

        ``cells`` has ``table_name``, the cell columns and ``load_id``.  Nothing
        is copied: scans and lookups read them together with what is appended,
        and their filters reach the source.
        """
        order = [F.lit(0).cast("long").alias("arrival"), F.lit(0).cast("long").alias("file_id"), F.lit(0).alias("record_no")]
        self._attached.append(cells.select("table_name", *CELL_COLS, F.col("load_id").cast("long").alias("load_id"), *order))
        self._last_load = None

    def held_families(self, name: str) -> list[str]:
        """The families that a table's stored versions use, declared or not."""
        return sorted(r["family"] for r in self.versions(name).select("family").distinct().collect())

    def drop(self, name: str) -> None:
        """Drop a table: its cells stop being readable and the name is free again.

        The cell files of a table that this store object created are removed;
        those of older tables are left to whoever looks after the folder.
        """
        entry = self._entry(name)
        if entry is None:
            raise TableError(f"Unknown table: {name}")
        marker = self.spark.createDataFrame(
            [(name, None, None, entry[0], True, _now_us())], CATALOG_SCHEMA
        )
        marker.write.mode("append").parquet(self._catalog_path)
        self._attached = [a.filter(F.col("table_name") != name) for a in self._attached]
        self._live = None
        if entry[0].rsplit("-", 1)[-1] in self._created:
            jvm = self.spark._jvm
            part = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(entry[0])
            cells = jvm.org.apache.hadoop.fs.Path(f"{self._cells_path}/table_uid={part}")
            cells.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(cells, True)

    # ------------------------------------------------------------ writes

    def _targets(self) -> DataFrame:
        rows = [(r["table_name"], r["table_uid"], r["family"]) for r in self._live_rows()]
        targets = self.spark.createDataFrame(rows, "_t STRING, table_uid STRING, _f STRING")
        # Metadata, one short row for each declared family.
        return F.broadcast(targets) if sum(len(text) for row in rows for text in row) <= BROADCAST_BYTES else targets

    def stored_rows(self, cells: DataFrame, load_id: int, table: str | None = None) -> DataFrame:
        """Shape cells into stored rows, resolving each table to its live generation.

        A cell of an unknown table or an undeclared family raises while the
        rows are produced, so the write that consumes them fails whole.
        Works on streaming DataFrames too.
        """
        if table is not None:
            cells = cells.withColumn("table_name", F.lit(table))
        cells = with_write_order(
            cells,
            F.col("load_id") if "load_id" in cells.columns else load_id,
            F.col("arrival") if "arrival" in cells.columns else None,
            F.col("file_id") if "file_id" in cells.columns else None,
            F.col("record_no") if "record_no" in cells.columns else None,
        )
        targets = self._targets()
        joined = cells.join(
            targets, (F.col("table_name") == F.col("_t")) & (F.col("family") == F.col("_f")), "left"
        )
        unknown = F.concat(F.lit("Undeclared family or unknown table: "), F.col("table_name"), F.lit(" "), F.col("family"))
        checked = F.when(F.col("table_uid").isNotNull(), F.col("table_uid")).otherwise(F.raise_error(unknown))
        return joined.select(
            "row_key",
            "qualifier",
            F.col("ts").cast("long").alias("ts"),
            "value",
            *ORDER_COLS,
            checked.alias("table_uid"),
            "family",
        )

    def next_load_id(self) -> int:
        """A new load id: the clock in epoch microseconds, but above every earlier load if the clock was set back."""
        path = f"{self.root}/loads"
        if self._last_load is None:
            loads = self._read_or_empty(path, "load_id BIGINT")
            for attached in self._attached:
                loads = loads.unionByName(attached.select("load_id"))
            self._last_load = loads.agg(F.max("load_id")).first()[0] or 0
        self._last_load = max(_now_us(), self._last_load + 1)
        self.spark.createDataFrame([(self._last_load,)], "load_id BIGINT").write.mode("append").parquet(path)
        return self._last_load

    def append(
        self, cells: DataFrame, table: str | None = None, load_id: int | None = None, in_key_order: bool = False
    ) -> int:
        """Append cells as one load and return its ``load_id``.

        ``cells`` has ``row_key``, ``family``, ``qualifier``, ``ts``, ``value``
        and, when ``table`` is None, ``table_name``.  Write-order columns that
        are present are kept (existing versions keep their ``load_id``; loads
        made of several files bring ``arrival``, ``file_id``, ``record_no``);
        missing ones are filled, ``load_id`` with a new id.  Nothing is stored
        when any cell names an unknown table or an undeclared family.
        ``in_key_order`` cells for one table are sorted by ``row_key`` in every
        partition already; they are written as they come, without a shuffle.
        """
        load = self.next_load_id() if load_id is None else load_id
        rows = self.stored_rows(cells, load, table)
        if in_key_order and table is not None and len(self.families(table)) <= OPEN_FILES:
            with open_files(self.spark):
                self._write_files(rows)
        else:
            self._write_cells(rows)
        return load

    def _write_cells(self, rows: DataFrame) -> None:
        # Group rows by their output folder so each task writes few, large files;
        # adaptive execution splits a hot table's share and merges small ones.
        # Sorted keys let lookups skip the parts of a file that cannot hold them.
        self._write_files(rows.hint("rebalance", "table_uid", "family").sortWithinPartitions("table_uid", "family", "row_key"))

    def _write_files(self, rows: DataFrame) -> None:
        # Keys that look random lie between the smallest and largest key of any file;
        # Bloom filters let lookups skip the row groups that do not hold them.
        bloom = {"parquet.bloom.filter.enabled#row_key": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
        rows.write.mode("append").options(**bloom).partitionBy("table_uid", "family").parquet(self._cells_path)

    def add_bulk(self, path: str, table: str) -> int | None:
        """Make the bulk files under ``path`` part of ``table`` as one load, without reading or copying their cells.

        Only a catalogue row is written; the files stay where they are and must
        not be moved.  Returns the load's id, or None if the table holds these
        files already.  Refuses files of an undeclared family.
        """
        declared = self.families(table)
        uid, _ = self._entry(table)
        if any(r["table_uid"] == uid and r["path"] == path for r in self._bulk_rows()):
            return None
        # Families are folder names, so no file is opened for them.
        unknown = {r["family"] for r in read_bulk(self.spark, path).select("family").distinct().collect()} - set(declared)
        if unknown:
            raise TableError(f"Undeclared family in {table}: {', '.join(sorted(unknown))}")
        load = self.next_load_id()
        row = self.spark.createDataFrame([(uid, path, load)], BULK_CATALOG_SCHEMA)
        row.write.mode("append").parquet(f"{self.root}/bulk")
        self._bulk = None
        return load

    def _bulk_rows(self) -> list:
        """One row for each folder of bulk files that was ever added: metadata, like the catalogue."""
        if self._bulk is None:
            self._bulk = self._read_or_empty(f"{self.root}/bulk", BULK_CATALOG_SCHEMA).collect()
        return self._bulk

    def _bulk_versions(self) -> list[DataFrame]:
        live = {r["table_uid"] for r in self._live_rows()}
        added = {"arrival": F.coalesce("arrival", F.lit(0).cast("long")), "file_id": F.coalesce("file_id", F.lit(0).cast("long")),
                 "record_no": F.coalesce("record_no", F.lit(0))}
        return [
            read_bulk(self.spark, r["path"]).withColumns(
                {**added, "table_uid": F.lit(r["table_uid"]), "load_id": F.lit(r["load_id"]).cast("long")}
            )
            for r in self._bulk_rows() if r["table_uid"] in live
        ]

    # ------------------------------------------------------------ upkeep

    def compact(self, versions: int, tables: Sequence[str] | None = None) -> None:
        """Keep the ``versions`` newest versions of every cell of ``tables`` (default: all tables).

        Of writes with one ``ts`` the current one stays.  Scans and row counts
        give the same as before, and later loads still win ties.
        """
        self._rewrite(tables, lambda cells: newest_versions(cells, versions, order=(*ORDER_COLS, "value")))

    def remove_load(self, load_id: int) -> None:
        """Take a load back out: the tables are as if it had never run."""
        names = self.versions().filter(F.col("load_id") == load_id).select("table_name").distinct()
        touched = [r["table_name"] for r in names.collect()]
        if touched:
            self._rewrite(touched, lambda cells: cells.filter(F.col("load_id") != load_id))

    def _rewrite(self, tables: Sequence[str] | None, change: Callable[[DataFrame], DataFrame]) -> None:
        """Write ``tables`` anew as ``change`` leaves their stored versions, and switch over to the new cells.

        The cells go to a new generation that nobody reads yet; one append to
        the catalogue then makes it the live one of every table, so a run that
        fails changes nothing.  Attached versions and bulk files of the tables
        become stored cells; their old files are left alone.  Streams write to
        the generation they started with: stop them first, restart them after.
        """
        live = [r for r in self._live_rows() if tables is None or r["table_name"] in tables]
        if tables is not None and (missing := set(tables) - {r["table_name"] for r in live}):
            raise TableError(f"Unknown table: {', '.join(sorted(missing))}")
        generation = uuid.uuid4().hex[:12]
        names = sorted({r["table_name"] for r in live})
        new_uid = F.concat(F.col("table_name"), F.lit("-"), F.lit(generation))
        cells = self.versions().filter(F.col("table_name").isin(names))
        self._write_cells(change(cells).select("row_key", "qualifier", "ts", "value", *ORDER_COLS, new_uid.alias("table_uid"), "family"))
        events = self.catalog().filter(F.col("table_name").isin(names)).select(
            "table_name", "family", "created_at", new_uid.alias("table_uid"), F.lit(False).alias("dropped"),
            F.lit(_now_us()).cast("long").alias("event_us"),
        )
        # All rows in one file, which appears at once.
        events.coalesce(1).write.mode("append").parquet(self._catalog_path)
        self._created.add(generation)
        self._attached = [a.filter(~F.col("table_name").isin(names)) for a in self._attached]
        self._live = None

    # ------------------------------------------------------------ streams

    @property
    def _sinks_path(self) -> str:
        return f"{self.root}/sinks"

    def stream_sink(self, name: str) -> str:
        """Folder where the stream ``name`` writes cells; reads include it from now on.

        Spark's file sink commits each micro-batch in its own log, so readers
        see exactly the batches that finished, each once.
        """
        path = f"{self.root}/streams/{name}"
        if path not in self._sink_paths():
            self.spark.createDataFrame([(name, path)], "name STRING, path STRING").write.mode("append").parquet(
                self._sinks_path
            )
            self._sinks = None
        return path

    def _sink_paths(self) -> list[str]:
        if self._sinks is None:
            try:
                rows = self.spark.read.parquet(self._sinks_path).select("path").distinct().collect()
                self._sinks = sorted(r["path"] for r in rows)
            except Exception as exc:
                if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                    self._sinks = []
                else:
                    raise
        return self._sinks

    # ------------------------------------------------------------ reads

    def _read_cells(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(CELLS_SCHEMA).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _all_versions(self) -> DataFrame:
        parts = [self._read_cells(self._cells_path)] + [self._read_cells(p) for p in self._sink_paths()]
        parts = [p for p in parts if p is not None] + self._bulk_versions()
        if not parts:
            return self.spark.createDataFrame([], CELLS_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def versions(self, name: str | None = None) -> DataFrame:
        """Every stored version of a table (or of all live tables), with ``table_name``.

        A single table is read by its generation's partition, so other
        tables' files are never opened.
        """
        cells = self._all_versions()
        if name is not None:
            entry = self._entry(name)
            if entry is None:
                raise TableError(f"Unknown table: {name}")
            cells = cells.filter(F.col("table_uid") == entry[0]).withColumn("table_name", F.lit(name))
        else:
            live = self._targets().select(F.col("_t").alias("table_name"), "table_uid").distinct()
            cells = cells.join(live, "table_uid")
        cells = cells.select("table_name", *CELL_COLS, *ORDER_COLS)
        for attached in self._attached:
            cells = cells.unionByName(attached if name is None else attached.filter(F.col("table_name") == name))
        return cells

    def scan(
        self,
        name: str | None = None,
        family: str | None = None,
        wide: bool = False,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Current value of every cell, long form (or one map per row with ``wide``).

        ``family`` keeps one family; ``columns`` keeps the listed
        ``family:qualifier`` columns.  Both filters prune family folders.
        """
        cells = self.versions(name)
        if family is not None:
            cells = cells.filter(F.col("family") == family)
        if columns:
            pairs = [c.split(":", 1) if ":" in c else [c, ""] for c in columns]
            cells = cells.filter(F.col("family").isin(sorted({f for f, _ in pairs})))
            wanted = [(F.col("family") == f) & (F.col("qualifier") == q) for f, q in pairs]
            match = wanted[0]
            for w in wanted[1:]:
                match = match | w
            cells = cells.filter(match)
        current = current_of_single(cells, order=WRITE_ORDER)
        return wide_rows(current) if wide else current

    def get(
        self, name: str, keys: DataFrame | Sequence[str], family: str | None = None, qualifier: str | None = None
    ) -> DataFrame:
        """Current cells of the rows whose keys are given, optionally one family or column.

        Keys are matched before versions are resolved, so only requested rows
        are aggregated.  A list of keys is a filter of the scan itself, which
        then skips files and row groups without them.
        """
        cells = self.versions(name)
        if isinstance(keys, DataFrame):
            cells = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
        else:
            cells = cells.filter(F.col("row_key").isin(list(keys)))
        if family is not None:
            cells = cells.filter(F.col("family") == family)
            if qualifier is not None:
                cells = cells.filter(F.col("qualifier") == qualifier)
        return current_cells(cells, order=WRITE_ORDER)

    def count_rows(self, name: str | None = None) -> DataFrame:
        """Distinct row keys per table."""
        return self.versions(name).groupBy("table_name").agg(F.count_distinct("row_key").alias("row_count"))

    # ------------------------------------------------------------ copies

    def _one_per_version(self, name: str) -> DataFrame:
        """One winner per ``(row_key, family, qualifier, ts)``: later write, then greater value."""
        v = self.versions(name)
        best = F.max(F.struct(*[F.col(c) for c in ORDER_COLS], F.col("value"))).alias("_w")
        return group_cells(v, ("row_key", "family", "qualifier", "ts")).agg(best).select(
            "row_key", "family", "qualifier", "ts", F.col("_w.value").alias("value")
        )

    def copy(self, src: str, dst: str) -> int:
        """Copy every stored version of ``src`` into the existing table ``dst`` as one load.

        ``dst`` must declare every family of ``src``.  Versions sharing a ``ts``
        are first reduced to their winner, because the copy gives all of them
        the same new load.
        """
        missing = set(self.families(src)) - set(self.families(dst))
        if missing:
            raise TableError(f"Undeclared family in {dst}: {', '.join(sorted(missing))}")
        return self.append(self._one_per_version(src), table=dst)

    def export(self, name: str, path: str) -> None:
        """Write a dump of every version (one per cell and ``ts``) to ``path``; refuse an existing path."""
        self._one_per_version(name).write.mode("errorifexists").partitionBy("family").parquet(path)

    def restore(self, path: str, name: str) -> int:
        """Load a dump written by ``export`` into the existing table ``name``, keeping each ``ts``."""
        return self.append(read_dump(self.spark, path), table=name)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """The cells of a dump.  The schema is given, so family ``007`` stays text and an empty dump has no rows."""
    return spark.read.schema(DUMP_SCHEMA).parquet(path).select(*CELL_COLS)


def write_bulk(cells: DataFrame, path: str, partitions: int | None = None, ranged: bool = False) -> None:
    """Write cells as key-sorted files, one folder per family, for bulk loading.

    ``partitions`` key ranges; by default ``spark.sql.shuffle.partitions``,
    which adaptive execution may merge into fewer, adjacent ranges.
    Cells are range-partitioned on ``row_key`` so each task holds one key
    range, then sorted by family and key; Spark writes one file per family
    per task, so within a family the files have disjoint key ranges and each
    is sorted by ``row_key``.  An existing ``path`` is refused.
    ``ranged`` cells come in such partitions already.
    """
    if not ranged:
        cells = cells.repartitionByRange(partitions, "row_key") if partitions else cells.repartitionByRange("row_key")
    ordered = cells.sortWithinPartitions(
        "family", "row_key", "qualifier", F.desc("ts")
    )
    ordered.write.mode("errorifexists").partitionBy("family").parquet(path)


def write_bulk_by_range(cells: DataFrame, path: str, starts: Sequence[str], tasks: int | None = None) -> None:
    """Write cells as key-sorted files that never cross the borders of a table's key ranges.

    ``starts`` has the first row key of each range, in order.  A cell belongs
    to the last range that starts at or before its key, or to the first one.
    Each file holds cells of one range, named in its column ``range_no``, so a
    range can take its files as they are.  A range is written by several tasks
    (``tasks`` for all ranges, by default ``spark.sql.shuffle.partitions``), so
    a hot key fills no single one.  An existing ``path`` is refused.
    """
    ranges = max(1, len(starts))
    share = max(1, (tasks or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))) // ranges)

    def range_of(low: int, high: int) -> Column:
        """The range among ``low`` to ``high`` that the key lies in, by halving."""
        if low == high:
            return F.lit(low)
        middle = (low + high + 1) // 2
        return F.when(F.col("row_key") >= starts[middle], range_of(middle, high)).otherwise(range_of(low, middle - 1))

    numbered = cells.withColumn("range_no", range_of(0, ranges - 1))
    task = F.col("range_no") * share + F.pmod(F.xxhash64(*cells.columns), F.lit(share)).cast("int")
    ordered = numbered.repartitionById(ranges * share, task).sortWithinPartitions("family", "row_key", "qualifier", F.desc("ts"))
    ordered.write.mode("errorifexists").partitionBy("family").parquet(path)


def read_bulk(spark: SparkSession, *paths: str) -> DataFrame:
    """Cells written by ``write_bulk`` or ``write_bulk_by_range``, every version as written.

    The schema is given, so an empty output folder reads as no rows.
    Write-order columns the writer did not include read as NULL.
    """
    return spark.read.schema(BULK_SCHEMA).parquet(*paths)
