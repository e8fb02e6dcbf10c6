"""The import pipeline over delivered files and their settings, as Spark plans.

Inputs are tables: ``text_files`` (one row per delivered file with its whole
``body``), ``load_specs`` (import settings), ``table_families`` (declared
families), and for the table side ``table_cells`` (stored versions) and
``row_lookups`` (key requests).  ``LoadTables.read`` loads them from a folder
of Parquet files; any DataFrames of the same shape work.

Plan shape.  Settings are a small configuration table: they are checked,
then joined to the files with a size-checked broadcast.  Each file is one row,
so splitting it into records is a projection plus ``posexplode`` inside the
scan's stage, and facts about a whole file (does a strict file hold a bad
record, how many cells does it write) are computed inside that row with
array functions, without a shuffle.  Shuffles happen only where the result
needs them: per-setting counters (partial sums first), byte offsets (a
window over narrow rows), and version resolution (partial ``max`` first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.joins import bounded_broadcast, fits_broadcast
from cellar.functions.text import (
    LINE_BREAK_PATTERN,
    drop_final_empty,
    epoch_micros_utc,
    epoch_millis_utc,
    literal_pattern,
    split_literal,
)
from cellar.operators.cells import CELL_TYPE, cell_array
from cellar.operators.fields import classify_records, record_error, split_fields, with_row_key
from cellar.operators.versions import CELL_KEY, current_cells, group_cells
from cellar.plans.specs import checked_specs, parse_column_specs
from cellar.sources.records import split_records, with_offsets

SKIP = "skip"
FAIL = "fail"
LINES = "lines"


class LoadTables:
    """The loader's input tables, read on first use.

    Settings are checked once per instance and the small result is cached,
    so every job built from the same instance reuses it.
    """

    NAMES = ("text_files", "load_specs", "table_families", "table_cells", "row_lookups")

    def __init__(
        self,
        text_files: DataFrame | None = None,
        load_specs: DataFrame | None = None,
        table_families: DataFrame | None = None,
        table_cells: DataFrame | None = None,
        row_lookups: DataFrame | None = None,
        *,
        spark: SparkSession | None = None,
        folder: str | None = None,
    ):
        self._frames = {
            "text_files": text_files,
            "load_specs": load_specs,
            "table_families": table_families,
            "table_cells": table_cells,
            "row_lookups": row_lookups,
        }
        self._spark = spark
        self._folder = folder
        self._checked: DataFrame | None = None
        self._specs_small: bool | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> LoadTables:
        """Tables ``<folder>/<name>.parquet``, each read when first needed."""
        return cls(spark=spark, folder=folder)

    def _get(self, name: str) -> DataFrame | None:
        if self._frames[name] is None and self._folder is not None:
            self._frames[name] = self._spark.read.parquet(f"{self._folder}/{name}.parquet")
        return self._frames[name]

    @property
    def text_files(self) -> DataFrame:
        return self._get("text_files")

    @property
    def load_specs(self) -> DataFrame:
        return self._get("load_specs")

    @property
    def table_families(self) -> DataFrame:
        return self._get("table_families")

    @property
    def table_cells(self) -> DataFrame | None:
        return self._get("table_cells")

    @property
    def row_lookups(self) -> DataFrame | None:
        return self._get("row_lookups")

    def with_files(self, text_files: DataFrame) -> LoadTables:
        """The same settings with other delivered files (for example a stream)."""
        other = LoadTables(text_files, self.load_specs, self.table_families, self.table_cells, self.row_lookups)
        other._checked, other._specs_small = self._checked, self._specs_small
        return other

    def checked_specs(self) -> DataFrame:
        """Every setting with its parsed shape, ``valid`` and ``reason``; cached, it is tiny."""
        if self._checked is None:
            self._checked = checked_specs(self.load_specs, self.table_families).cache()
        return self._checked

    def valid_specs(self) -> DataFrame:
        return self.checked_specs().filter(F.col("valid"))

    def specs_small(self) -> bool:
        """Whether the settings take few enough bytes to broadcast; every settings frame is derived from them."""
        if self._specs_small is None:
            self._specs_small = fits_broadcast(self.load_specs)
        return self._specs_small


def _is_ntz(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "timestamp_ntz"


def policy(on_bad: Column) -> Column:
    """``'fail'`` for strict settings, ``'skip'`` otherwise (NULL means skip)."""
    return F.when(on_bad == FAIL, F.lit(FAIL)).otherwise(F.lit(SKIP))


def _spec_files(t: LoadTables, specs: DataFrame, spec_cols: list[str]) -> DataFrame:
    """Files joined to their settings; the settings side is broadcast when proven small."""
    side = specs.select("spec_id", *spec_cols)
    if t.specs_small():
        side = F.broadcast(side)
    return t.text_files.join(side, "spec_id")


def version_stamp(t: LoadTables) -> Column:
    """The version of every cell of a file: the setting's stamp, else the file's write time."""
    written = epoch_millis_utc(F.col("written_at"), _is_ntz(t.text_files, "written_at"))
    return F.coalesce(F.col("stamp_ts"), written).cast("long")


def arrival_micros(t: LoadTables) -> Column:
    """When a file arrived, in epoch microseconds: the order of imported loads."""
    return epoch_micros_utc(F.col("arrived_at"), _is_ntz(t.text_files, "arrived_at")).cast("long")


VALID_COLS = [
    "target",
    "record_sep",
    "field_sep",
    "source",
    "strip_until",
    "on_bad",
    "stamp_ts",
    "bulk_output",
    "width",
    "key_index",
    "entries",
]

# File-level columns carried on every record of a valid setting.
FILE_COLS = [
    "file_id",
    "spec_id",
    "path",
    "target",
    "field_sep",
    "strip_until",
    "policy",
    "bulk_output",
    "width",
    "key_index",
    "entries",
    "ts",
    "arrival",
]


def valid_files(t: LoadTables) -> DataFrame:
    """One row per delivered file of a valid setting, with its settings and version stamp."""
    files = _spec_files(t, t.valid_specs(), VALID_COLS)
    return files.withColumn("ts", version_stamp(t)).withColumn("arrival", arrival_micros(t)).withColumn(
        "policy", policy(F.col("on_bad"))
    )


def _record_pieces(files: DataFrame) -> Column:
    """The raw split of each body, by its setting's source."""
    pattern = F.when(F.col("source") == LINES, F.lit(LINE_BREAK_PATTERN)).otherwise(literal_pattern(F.col("record_sep")))
    return drop_final_empty(F.split(F.col("body"), pattern, -1))


def with_file_facts(files: DataFrame) -> DataFrame:
    """Add per-file facts computed inside the file's row, without a shuffle.

    ``n_records``, ``n_bad``, ``first_bad_record``, ``first_error`` and
    ``n_cells`` (cells of its good records).  Each record is split into fields
    once, kept as an array of field counts.
    """
    recs = files.withColumn("_recs", _record_pieces(files))
    recs = recs.withColumn("_nf", F.transform("_recs", lambda r: F.size(split_literal(r, F.col("field_sep")))))
    errs = F.transform("_nf", lambda n: record_error(n, F.col("width"), F.col("key_index")))
    recs = recs.withColumn("_errs", errs)
    first = F.array_position(F.transform("_errs", lambda e: e.isNotNull()), True)
    cells_of = F.aggregate(
        F.arrays_zip(F.col("_nf").alias("n"), F.col("_errs").alias("e")),
        F.lit(0).cast("long"),
        lambda acc, x: acc
        + F.when(x["e"].isNull(), F.size(F.filter("entries", lambda en: en["position"] < x["n"]))).otherwise(0),
    )
    return recs.select(
        *[c for c in files.columns if c != "body"],
        F.size("_recs").cast("long").alias("n_records"),
        F.size(F.filter("_errs", lambda e: e.isNotNull())).cast("long").alias("n_bad"),
        F.when(first > 0, (first - 1).cast("int")).alias("first_bad_record"),
        F.when(first > 0, F.get("_errs", (first - 1).cast("int"))).alias("first_error"),
        cells_of.alias("n_cells"),
    )


def scan_valid_records(t: LoadTables, with_ends: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records of every file of a valid setting, classified.

    Columns: ``FILE_COLS`` and ``extra``, ``record_no``, ``value``, ``fields``,
    ``n_fields``, ``error`` and ``row_key`` (NULL where the record has none).
    """
    files = valid_files(t)
    recs = split_records(
        files,
        record_sep=F.col("record_sep"),
        lines=F.col("source") == LINES,
        keep=FILE_COLS + list(extra),
        with_ends=with_ends,
    )
    recs = split_fields(recs, F.col("field_sep"))
    recs = classify_records(recs, F.col("width"), F.col("key_index"))
    return with_row_key(recs, F.col("key_index"))


def good_cells(records: DataFrame, keep: list[str]) -> DataFrame:
    """Cells of the good records in ``records``: ``keep``, ``row_key``, ``family``, ``qualifier``, ``value``.

    A bad record yields an empty cell array instead of being filtered out:
    a filter on ``error`` would be pushed below the field split and split
    every record twice.
    """
    cells = cell_array(F.col("fields"), F.col("entries"), F.col("strip_until"))
    none = F.array().cast(f"array<{CELL_TYPE}>")
    return records.select(*keep, "row_key", F.inline(F.when(F.col("error").isNull(), cells).otherwise(none)))


# ---------------------------------------------------------------- settings


def parse_column_spec(t: LoadTables) -> DataFrame:
    return parse_column_specs(t.load_specs)


def validate_load_specs(t: LoadTables) -> DataFrame:
    return t.checked_specs().select("spec_id", "valid", "reason")


# ---------------------------------------------------------------- record scans


def _all_spec_files(t: LoadTables) -> DataFrame:
    return _spec_files(t, t.load_specs, ["record_sep", "field_sep", "source"])


def separator_records(t: LoadTables, binary: bool = False) -> DataFrame:
    """Records of files read by the separator source (any setting with a record separator)."""
    files = _all_spec_files(t).filter((F.col("source") != LINES) & (F.col("record_sep") != ""))
    recs = split_records(files, record_sep=F.col("record_sep"), keep=["file_id"], binary=binary)
    return recs.select("file_id", F.col("record_no").cast("int"), "value")


def line_records(t: LoadTables) -> DataFrame:
    """Records of files whose setting names the plain line source."""
    files = _all_spec_files(t).filter(F.col("source") == LINES)
    recs = split_records(files, record_sep=None, lines=True, keep=["file_id"])
    return recs.select("file_id", F.col("record_no").cast("int"), "value")


def _both_sources(t: LoadTables, keep: list[str], with_ends: bool = False) -> DataFrame:
    files = _all_spec_files(t).filter((F.col("source") == LINES) | (F.col("record_sep") != ""))
    return split_records(
        files, record_sep=F.col("record_sep"), lines=F.col("source") == LINES, keep=keep, with_ends=with_ends
    )


def record_offsets(t: LoadTables) -> DataFrame:
    recs = _both_sources(t, ["file_id"], with_ends=True)
    out = with_offsets(recs, "file_id")
    return out.select("file_id", F.col("record_no").cast("int"), "start_offset", "end_offset")


def field_split(t: LoadTables) -> DataFrame:
    recs = _both_sources(t, ["file_id", "field_sep"]).filter(F.col("field_sep") != "")
    return split_fields(recs, F.col("field_sep")).select("file_id", F.col("record_no").cast("int"), "fields")


# ---------------------------------------------------------------- validation and policies


def classify_bad_records(t: LoadTables) -> DataFrame:
    recs = scan_valid_records(t)
    return recs.select("file_id", F.col("record_no").cast("int"), F.col("n_fields").cast("int"), "error")


def extract_row_key(t: LoadTables) -> DataFrame:
    recs = scan_valid_records(t).filter(F.col("error").isNull())
    return recs.select("file_id", F.col("record_no").cast("int"), "row_key")


def skip_bad_records(t: LoadTables) -> DataFrame:
    recs = scan_valid_records(t).filter((F.col("policy") == SKIP) & F.col("error").isNull())
    return recs.select("file_id", F.col("record_no").cast("int"), "value")


def fail_on_bad_records(t: LoadTables) -> DataFrame:
    files = with_file_facts(valid_files(t).filter(F.col("policy") == FAIL))
    return files.select("file_id", (F.col("n_bad") > 0).alias("failed"), "first_bad_record", "first_error")


def reject_report(t: LoadTables, refused: DataFrame | None = None) -> DataFrame:
    """Every bad record of skip-mode files with its byte range, reason and text.

    ``refused`` adds records that parsed well but were turned down later:
    ``file_id``, ``record_no`` and ``error``, one row each.

    Offsets need every record's length, so all records pass through one
    window keyed by file, but only bad records carry their text into it.
    """
    recs = scan_valid_records(t, with_ends=True).filter(F.col("policy") == SKIP)
    if refused is not None:
        later = refused.withColumnRenamed("error", "_refused")
        recs = recs.join(later, ["file_id", "record_no"], "left").withColumn("error", F.coalesce("error", "_refused"))
    bad = F.col("error").isNotNull()
    recs = recs.select(
        "file_id",
        "path",
        "record_no",
        "value",
        "end_bytes",
        "error",
        F.when(bad, F.col("value")).alias("_text"),
    )
    out = with_offsets(recs, "file_id", carry=["path", "error", "_text"]).filter(F.col("error").isNotNull())
    return out.select(
        "file_id",
        "path",
        F.col("record_no").cast("int"),
        "start_offset",
        "end_offset",
        "error",
        F.col("_text").alias("value"),
    )


def count_bad_records(t: LoadTables) -> DataFrame:
    """Bad records per skip-mode setting; settings with no file or no bad record give 0."""
    skip_specs = t.valid_specs().filter(policy(F.col("on_bad")) == SKIP)
    recs = scan_valid_records(t).filter(F.col("policy") == SKIP)
    counts = recs.groupBy("spec_id").agg(F.count("error").alias("bad_records"))
    out = skip_specs.select("spec_id").join(counts, "spec_id", "left")
    return out.select("spec_id", F.coalesce("bad_records", F.lit(0)).cast("long").alias("bad_records"))


def bad_records_by_reason(t: LoadTables) -> DataFrame:
    recs = scan_valid_records(t).filter(F.col("error").isNotNull())
    return recs.groupBy("spec_id", "error").agg(F.count(F.lit(1)).alias("records"))


def repeated_keys_per_file(t: LoadTables) -> DataFrame:
    recs = scan_valid_records(t).filter(F.col("error").isNull())
    counts = recs.groupBy("file_id", "row_key").agg(F.count(F.lit(1)).alias("records"))
    return counts.filter(F.col("records") >= 2)


# ---------------------------------------------------------------- cells


def unpivot_to_cells(t: LoadTables) -> DataFrame:
    cells = good_cells(scan_valid_records(t), ["file_id", "record_no"])
    return cells.select(
        "file_id", F.col("record_no").cast("int"), "row_key", "family", "qualifier", "value"
    )


def strip_value_prefix(t: LoadTables) -> DataFrame:
    recs = scan_valid_records(t).filter(F.col("strip_until").isNotNull())
    cells = good_cells(recs, ["file_id", "record_no"])
    return cells.select("file_id", F.col("record_no").cast("int"), "family", "qualifier", "value")


def stamp_cell_versions(t: LoadTables) -> DataFrame:
    return valid_files(t).select("file_id", "ts")


def assemble_row_mutations(t: LoadTables) -> DataFrame:
    good = scan_valid_records(t).filter(F.col("error").isNull())
    cells = cell_array(F.col("fields"), F.col("entries"), F.col("strip_until"))
    return good.select("file_id", F.col("record_no").cast("int"), "row_key", "ts", cells.alias("cells"))


def map_columns_wide(t: LoadTables, spec_id: int = 3, qualifiers: tuple[str, ...] = ("cq", "cq2")) -> DataFrame:
    """Wide rows of one setting's good records, one column per named qualifier.

    Each column takes the field at its entry's position: absent fields are
    NULL, empty fields ``''``.
    """
    recs = scan_valid_records(t).filter((F.col("spec_id") == spec_id) & F.col("error").isNull())
    cols = []
    for q in qualifiers:
        pos = F.get(F.filter("entries", lambda e: e["qualifier"] == q), 0)["position"]
        cols.append(F.get("fields", pos).alias(q))
    return recs.select("file_id", F.col("record_no").cast("int"), "row_key", *cols)


def loaded_cells(t: LoadTables, bulk: bool = False) -> DataFrame:
    """Cells the import job writes.

    ``bulk=False``: cells of settings that load tables.  Skip-mode files
    write their good records; a strict file writes every cell when it has no
    bad record and none otherwise; that per-file verdict is computed inside
    the file's row, so no shuffle is needed to hold back a failed file.
    ``bulk=True``: cells of bulk-output settings (good records).
    Columns: ``table_name``, ``file_id``, ``record_no``, ``row_key``,
    ``family``, ``qualifier``, ``ts``, ``value``, ``arrival``, ``bulk_output``
    and ``policy``.
    """
    files = valid_files(t)
    files = files.filter(F.col("bulk_output").isNotNull() if bulk else F.col("bulk_output").isNull())
    def is_bad(record: Column) -> Column:
        n_fields = F.size(split_literal(record, F.col("field_sep")))
        return record_error(n_fields, F.col("width"), F.col("key_index")).isNotNull()

    strict_bad = F.exists(_record_pieces(files), is_bad)
    files = files.withColumn("_failed", F.when(F.col("policy") == FAIL, strict_bad).otherwise(F.lit(False)))
    files = files.filter(~F.col("_failed"))
    recs = split_records(
        files, record_sep=F.col("record_sep"), lines=F.col("source") == LINES, keep=FILE_COLS
    )
    recs = classify_records(split_fields(recs, F.col("field_sep")), F.col("width"), F.col("key_index"))
    recs = with_row_key(recs, F.col("key_index"))
    cells = good_cells(recs, ["target", "file_id", "record_no", "ts", "arrival", "bulk_output", "policy"])
    return cells.select(
        F.col("target").alias("table_name"),
        "file_id",
        F.col("record_no").cast("int"),
        "row_key",
        "family",
        "qualifier",
        "ts",
        "value",
        "arrival",
        "bulk_output",
        "policy",
    )


IMPORT_COLS = ["table_name", "file_id", "record_no", "row_key", "family", "qualifier", "ts", "value"]


def import_cells(t: LoadTables) -> DataFrame:
    return loaded_cells(t).select(*IMPORT_COLS)


def import_job_counts(t: LoadTables) -> DataFrame:
    """Per load: records read, good and bad records, and cells written.

    A strict file with a bad record writes no cells.  All counts are facts
    of one file, computed in its row.
    """
    files = with_file_facts(valid_files(t))
    failed = (F.col("policy") == FAIL) & (F.col("n_bad") > 0)
    return files.select(
        "file_id",
        F.col("n_records").alias("records"),
        (F.col("n_records") - F.col("n_bad")).alias("good_records"),
        F.col("n_bad").alias("bad_records"),
        F.when(failed, F.lit(0).cast("long")).otherwise(F.col("n_cells")).alias("cells"),
    )


# ---------------------------------------------------------------- versions


STORED_ORDER = ("ts", "load_id", "value")


def scan_table_current(t: LoadTables) -> DataFrame:
    """Current value of every stored cell: greatest ts, then latest load, then greatest value."""
    return current_cells(t.table_cells, order=STORED_ORDER)


def versioned(t: LoadTables) -> DataFrame:
    """Stored versions plus imported cells, each with its place in write order.

    Stored loads come first, in ``load_id`` order, ties going to the greater
    value; each imported file is one later load, ordered by arrival then
    ``file_id``, and within it the later record wins.
    """
    stored = t.table_cells.select(
        "table_name",
        "row_key",
        "family",
        "qualifier",
        "ts",
        "value",
        F.lit(0).alias("phase"),
        F.col("load_id").alias("load"),
        F.lit(0).cast("long").alias("file"),
        F.lit(0).alias("record"),
    )
    imported = loaded_cells(t).select(
        "table_name",
        "row_key",
        "family",
        "qualifier",
        "ts",
        "value",
        F.lit(1).alias("phase"),
        F.col("arrival").alias("load"),
        F.col("file_id").alias("file"),
        F.col("record_no").alias("record"),
    )
    return stored.unionByName(imported)


UPSERT_ORDER = ("ts", "phase", "load", "file", "record", "value")


def import_upsert_table(t: LoadTables) -> DataFrame:
    return current_cells(versioned(t), order=UPSERT_ORDER)


def import_change_set(t: LoadTables) -> DataFrame:
    """Cells that the import adds or gives another value: ``ts``, ``old_value`` (NULL if new) and ``new_value``.

    The winners before and after the import come from one aggregate, so every
    version is shuffled at most once.
    """
    rank = F.struct(*UPSERT_ORDER)
    best = group_cells(versioned(t), CELL_KEY).agg(
        F.max(F.when(F.col("phase") == 0, rank)).alias("_old"), F.max(rank).alias("_new")
    )
    changed = best.filter(~F.col("_old.value").eqNullSafe(F.col("_new.value")))
    return changed.select(
        *CELL_KEY, F.col("_new.ts").alias("ts"), F.col("_old.value").alias("old_value"), F.col("_new.value").alias("new_value")
    )


# ---------------------------------------------------------------- delivery and skew reports


def repeat_deliveries(t: LoadTables) -> DataFrame:
    """Delivered files that repeat an earlier delivery: same setting, text and write time.

    One row per repeat: ``file_id``, ``first_file_id`` (the earliest arrival,
    then the lowest id, of its copies) and ``delay_ms`` after that first
    arrival.  A text is identified by its SHA-256 digest and byte length, so
    only narrow rows are shuffled, never the texts.  The first copy of each
    group comes from a partial ``min`` aggregate, and the per-group firsts are
    broadcast when their size is proven small, so even a group of copies
    holding a large share of all deliveries is never gathered in one task.
    """
    files = t.text_files.select(
        "file_id",
        "spec_id",
        "written_at",
        "arrived_at",
        F.sha2("body", 256).alias("_h"),
        F.octet_length("body").alias("_n"),
    )
    group = ["spec_id", "written_at", "_h", "_n"]
    first = files.groupBy(*group).agg(F.min(F.struct("arrived_at", "file_id")).alias("_first"))
    firsts = first.select(
        *group, F.col("_first.file_id").alias("first_file_id"), F.col("_first.arrived_at").alias("_first_at")
    )
    joined = files.join(bounded_broadcast(firsts), group)
    joined = joined.filter(F.col("file_id") != F.col("first_file_id"))
    ntz = _is_ntz(t.text_files, "arrived_at")
    delay = epoch_millis_utc(F.col("arrived_at"), ntz) - epoch_millis_utc(F.col("_first_at"), ntz)
    return joined.select("file_id", "first_file_id", delay.cast("long").alias("delay_ms"))


def late_deliveries(t: LoadTables, min_delay_hours: int = 24) -> DataFrame:
    """Files that landed more than ``min_delay_hours`` after they were written.

    ``file_id``, ``spec_id``, ``path`` and ``delay_ms``.  Late files are still
    imported in arrival order; this reports them for the producers.
    """
    ntz = _is_ntz(t.text_files, "arrived_at")
    delay = epoch_millis_utc(F.col("arrived_at"), ntz) - epoch_millis_utc(F.col("written_at"), ntz)
    out = t.text_files.select("file_id", "spec_id", "path", delay.cast("long").alias("delay_ms"))
    return out.filter(F.col("delay_ms") > F.lit(min_delay_hours * 3_600_000))


def hot_row_keys(t: LoadTables, min_share: float = 0.01) -> DataFrame:
    """Row keys holding at least ``min_share`` of their table's stored versions.

    ``table_name``, ``row_key``, ``versions`` and ``share``.  Versions are
    counted per key with partial sums, so a hot key reaches the shuffle as one
    row per task; per-table totals are one row per table.
    """
    per_key = t.table_cells.groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("versions"))
    totals = per_key.groupBy("table_name").agg(F.sum("versions").alias("_total"))
    # One row per table; adaptive execution broadcasts it once its measured size is small.
    out = per_key.join(totals, "table_name")
    share = F.col("versions") / F.col("_total")
    return out.filter(share >= min_share).select("table_name", "row_key", "versions", share.alias("share"))
