"""Load delimited text files into a table (or bulk files) with one import setting.

``import_text`` is the whole job for text files on disk: read records ended
by a literal separator, split fields on another, check them against the
column spec, build cells, stamp one version, and write them.  The setting is
checked before any file is read.  In strict mode (``on_bad="fail"``) a bad
record raises inside the write, so Spark aborts the job and commits nothing.

Counts come from observed metrics of the write itself, so the input is read
once; bulk output samples its input for range partitioning, which would run
the observation twice, so there the counts are a separate aggregate.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.joins import BROADCAST_BYTES
from cellar.functions.spec import ColumnSpec, check_separators
from cellar.operators.cells import to_cells, value_entries, with_timestamp
from cellar.operators.fields import classify_records, split_fields, with_row_key
from cellar.operators.mapping import Mapper, map_records
from cellar.operators.validation import bad_records, fail_on_bad_records, skip_bad_records
from cellar.sources.records import LATIN1, as_bytes_text, locate_records, read_input_format, read_source, scan_records, stored_text
from cellar.tables import CellTables, read_bulk, write_bulk

SEPARATOR = "separator"
LINES = "lines"
FORMAT = "format"
HADOOP = "hadoop"
PLACE = ["path", "block", "place"]

@dataclass
class TextImport:
    """What an import did: counts of the load and its reject report."""

    records: int
    good_records: int
    bad_records: int
    cells: int
    load_id: int | None
    rejects: DataFrame
    #: Every file read, with the number that its cells carry as ``arrival``.
    files: DataFrame


def parse_text(
    spark: SparkSession,
    path: str,
    spec: ColumnSpec,
    *,
    field_sep: str = "\t",
    record_sep: str = "\n",
    source: str = SEPARATOR,
    source_format: str | None = None,
    source_options: dict | None = None,
) -> DataFrame:
    """Records of the files under ``path`` with ``fields``, ``error`` and ``row_key``.

    ``source`` is ``"separator"`` (records end at ``record_sep``), ``"lines"``
    (plain lines), or ``"format"`` to take records from any Spark data source
    named by ``source_format``, one record per row of its ``value`` column;
    where such records end in their file is not known, so their offsets are NULL.
    ``"hadoop"`` takes them from the Hadoop input format whose class
    ``source_format`` names (see ``read_input_format``); the record's key, where
    it is a number, stands in ``block``.
    Columns: those of ``scan_records``, and ``fields``, ``n_fields``, ``error``,
    ``row_key``.  Texts hold one character per byte, so no byte is replaced;
    ``stored_text`` turns them back.
    """
    if source in (FORMAT, HADOOP):
        unknown = [F.lit(None).cast("long").alias(c) for c in ("end_bytes", "file_size")]
        if source == HADOOP:
            rows = read_input_format(spark, path, source_format, **(source_options or {}))
        else:
            rows = read_source(spark, path, source_format or "text", **(source_options or {})).withColumn("key", F.lit("0"))
        records = rows.select(
            "path", F.col("key").try_cast("long").alias("block"), F.col("seq").alias("place"),
            F.decode(F.col("value").cast("binary"), LATIN1).alias("value"), *unknown,
        )
    else:
        records = scan_records(spark, path, None if source == LINES else record_sep)
    parsed = classify_records(split_fields(records, as_bytes_text(field_sep)), spec.width, spec.key_index)
    return with_row_key(parsed, spec.key_index)


def reject_report(parsed: DataFrame, refused: DataFrame | None = None, keyed: bool = False) -> DataFrame:
    """Bad records with their file, number, byte range, reason and text.

    ``refused`` adds the records that a mapper turned down: their ``PLACE`` and
    ``error``.  ``keyed`` records come from a source that gives each a key; it
    is reported as ``start_offset``, which it is for Hadoop's text formats.
    """
    if refused is not None:
        later = refused.filter("error is not null").groupBy(*PLACE).agg(F.min("error").alias("_refused"))
        parsed = parsed.join(later, PLACE, "left").withColumn("error", F.coalesce("error", "_refused")).drop("_refused")
    text = F.when(F.col("error").isNotNull(), stored_text(F.col("value"))).alias("_text")
    if keyed:
        placed = parsed.select("path", F.col("place").alias("record_no"), F.col("block").alias("start_offset"), F.lit(None).cast("long").alias("end_offset"), "error", text)
    else:
        placed = locate_records(parsed.select("*", text), carry=["error", "_text"])
    return bad_records(placed).select(
        "path", "record_no", "start_offset", "end_offset", "error", F.col("_text").alias("value")
    )


def plain_path(path: Column) -> Column:
    """One form for local files, which are listed as file:///a and read as file:/a."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def file_numbers(parsed: DataFrame) -> DataFrame:
    """Every file of a scan with its place in the order of names: ``path``, ``arrival``."""
    names = parsed.inputFiles()
    if not names:  # the records come from a Hadoop input format, which only they know the files of
        by_name = F.row_number().over(Window.orderBy("path")) - 1
        return parsed.select(plain_path(F.col("path")).alias("path")).distinct().withColumn("arrival", by_name.cast("long"))
    files = sorted(re.sub("^file:/+", "file:/", name) for name in names)
    numbers = parsed.sparkSession.createDataFrame([(name, k) for k, name in enumerate(files)], "path STRING, arrival BIGINT")
    # Spark does not know how short this list is and would shuffle the cells to join them with it.
    return F.broadcast(numbers) if sum(map(len, files)) <= BROADCAST_BYTES else numbers


def exact_cells(good: DataFrame, spec: ColumnSpec, strip_until: str | None) -> DataFrame:
    """Cells of good records, keys and values as the bytes of the file."""
    cells = to_cells(good, spec, as_bytes_text(strip_until), keep=["path", "block", "place"])
    return cells.withColumns({c: stored_text(F.col(c)) for c in ("row_key", "value")})


def in_write_order(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Cells with the columns that order a load: by file, then by position in it."""
    cells = cells.withColumn("path", plain_path(F.col("path"))).join(files, "path", "left")
    # The low 33 bits of a place count the rows of the task that read the block.
    row = F.col("place").bitwiseAND(F.lit((1 << 33) - 1)).cast("int")
    return cells.withColumn("record_no", row).withColumnRenamed("block", "file_id").drop("path", "place")


def by_end_offset(parsed: DataFrame) -> DataFrame:
    """The same records, each placed by the offset where it ends in its file; one shuffle."""
    placed = locate_records(parsed, carry=["value", "fields", "error", "row_key"])
    return placed.withColumn("place", F.lit(0).cast("long")).withColumnRenamed("end_offset", "block")


def import_or_set_aside(
    spark: SparkSession, path: str, columns: str, aside: str, *, store: CellTables, table: str,
    field_sep: str = "\t", record_sep: str = "\n", strip_until: str | None = None, ts: int | None = None,
) -> DataFrame:
    """Load each file under ``path`` whole, or set it aside if it has a bad record.

    Files set aside are rows of the new Parquet folder ``aside``, with their
    unchanged ``content`` and their first bad record; such a file must fit in
    a row (2 GB).  Returns one row per file: ``path``, ``loaded``, ``cells``,
    and for a failed file ``end_offset``, ``error`` and ``record`` (bytes).
    """
    check_separators(field_sep, record_sep, strip_until)
    spec = ColumnSpec.parse(columns)
    spec.check(set(store.families(table)))
    parsed = parse_text(spark, path, spec, field_sep=field_sep, record_sep=record_sep)
    files = file_numbers(parsed)
    bad = F.struct("record_no", "end_offset", "error", F.col("value").cast("binary").alias("record"))
    first = reject_report(parsed).groupBy(plain_path(F.col("path")).alias("path")).agg(F.min(bad).alias("_bad"))
    whole = spark.read.format("binaryFile").load(path).select(plain_path(F.col("path")).alias("path"), "content")
    whole.join(first, "path").select("path", "content", "_bad.end_offset", "_bad.error", "_bad.record").write.parquet(aside)
    failed = spark.read.parquet(aside).drop("content")
    good = parsed.withColumn("path", plain_path(F.col("path"))).join(failed, "path", "left_anti")
    load_id = store.append(in_write_order(with_timestamp(exact_cells(good, spec, strip_until), ts), files), table=table)
    written = store.versions(table).filter(F.col("load_id") == load_id).groupBy("arrival").agg(F.count(F.lit(1)).alias("_cells"))
    return files.join(written, "arrival", "left").join(failed, "path", "left").select(
        "path", F.col("error").isNull().alias("loaded"), F.coalesce("_cells", F.lit(0)).cast("long").alias("cells"),
        "end_offset", "error", "record",
    )


def import_text(
    spark: SparkSession,
    path: str,
    columns: str,
    *,
    store: CellTables | None = None,
    table: str | None = None,
    field_sep: str = "\t",
    record_sep: str = "\n",
    strip_until: str | None = None,
    on_bad: str = "skip",
    ts: int | Column | None = None,
    bulk_output: str | None = None,
    source: str = SEPARATOR,
    source_format: str | None = None,
    source_options: dict | None = None,
    mapper: Mapper | None = None,
    keep_offsets: bool = False,
) -> TextImport:
    """Import the text files under ``path`` into ``table`` of ``store``, or as bulk files.

    ``columns`` is the column spec (``HBASE_ROW_KEY,cf:cq,...``).  Bad
    records are skipped, reported and counted (``on_bad="skip"``) or fail
    the load (``"fail"``).  ``ts`` is the version of every cell (default: the
    clock, read once), or a column made from ``path``, where files carry it in
    their names.  ``mapper`` replaces the record-to-cells step; see
    ``operators.mapping``.  Of one cell in several files, the file whose name
    comes last wins, then the later record, as long as the mapper hands on
    ``origin``.  Keys and values are stored byte for byte.
    ``keep_offsets`` stores as ``file_id`` of a cell the offset where its record
    ends in the file, for one more shuffle of the records.
    """
    check_separators(field_sep, record_sep if source == SEPARATOR else None, strip_until)
    spec = ColumnSpec.parse(columns)
    if bulk_output is None:
        if store is None or table is None:
            raise ValueError("give a store and a table, or a bulk_output folder")
        spec.check(set(store.families(table)))
    else:
        spec.check()
    if on_bad not in ("skip", "fail"):
        raise ValueError("on_bad is 'skip' or 'fail'")

    parsed = parse_text(
        spark,
        path,
        spec,
        field_sep=field_sep,
        record_sep=record_sep,
        source=source,
        source_format=source_format,
        source_options=source_options,
    )
    files, placed = file_numbers(parsed), by_end_offset if keep_offsets else (lambda records: records)
    where = F.concat(F.col("path"), F.lit(": "), stored_text(F.col("value")))

    def mapped(good: DataFrame) -> DataFrame:
        """The mapper's cells, made of the text as it is stored."""
        fields = F.transform("fields", stored_text)
        given = {
            "value": stored_text(F.col("value")), "fields": fields, "row_key": F.get(fields, spec.key_index), "entries": value_entries(spec),
            "key_index": F.lit(spec.key_index), "strip_until": F.lit(strip_until).cast("string"), "target": F.lit(table).cast("string"),
        }
        return map_records(good.withColumns(given), mapper, PLACE)

    def cells_of(records: DataFrame) -> DataFrame:
        good = fail_on_bad_records(records, where) if on_bad == "fail" else skip_bad_records(records)
        if mapper is None:
            # A record is much smaller than its cells, so records are brought in the order of their keys.
            good = good.sortWithinPartitions("row_key") if bulk_output is None else good.repartitionByRange("row_key")
        cells = exact_cells(good, spec, strip_until) if mapper is None else mapped(good)
        # File and position order the versions of one cell that one load writes.
        order = [c for c in (*PLACE, "error") if c in cells.columns]
        return with_timestamp(cells, ts).select("row_key", "family", "qualifier", "ts", "value", *order)

    def accepted(cells: DataFrame) -> DataFrame:
        """Without what the mapper refused, and with the number of each cell's file in the order of names."""
        if "error" in cells.columns:
            cells = (fail_on_bad_records(cells) if on_bad == "fail" else skip_bad_records(cells)).drop("error")
        if not set(PLACE) <= set(cells.columns):
            return cells
        return in_write_order(cells, files)

    if bulk_output is not None:
        cells = cells_of(placed(parsed))
        write_bulk(accepted(cells), bulk_output, ranged=mapper is None)
        totals = parsed.agg(F.count(F.lit(1)).alias("records"), F.count("error").alias("bad")).first()
        refused = cells.filter("error is not null").count() if "error" in cells.columns else 0
        records, bad = totals["records"], totals["bad"] + refused
        n_cells = read_bulk(spark, bulk_output).count()
        load_id = None
    else:
        seen = Observation("records")
        written = Observation("cells")
        observed = parsed.observe(seen, F.count(F.lit(1)).alias("records"), F.count("error").alias("bad"))
        cells = cells_of(placed(observed))
        refused = F.count("error") if "error" in cells.columns else F.lit(0) * F.count(F.lit(1))
        cells = cells.observe(written, F.count(F.lit(1)).alias("rows"), refused.alias("refused"))
        load_id = store.append(accepted(cells), table=table, in_key_order=mapper is None)
        records, bad = seen.get["records"], seen.get["bad"] + written.get["refused"]
        n_cells = written.get["rows"] - written.get["refused"]
    refusals = mapped(skip_bad_records(parsed)) if mapper is not None else None
    if refusals is not None and not set(PLACE) <= set(refusals.columns):
        refusals = None  # a mapper that hides where its records come from
    return TextImport(records, records - bad, bad, n_cells, load_id, reject_report(parsed, refusals, source == HADOOP), files)
