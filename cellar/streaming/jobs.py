"""Streaming imports: load delivered files as they land, and keep counters and reports current.

Files arrive as rows of a Parquet folder (one row per delivered file, shaped
like ``text_files``) read with ``readStream``.  Every per-file result of the
import is a function of that file's row alone (its records, its bad records,
its cells), so the streaming jobs need no state store: each micro-batch is
transformed on its own and appended to a Parquet file sink.  Spark's file
sink and checkpoint make that exactly-once: a restart resumes after the last
committed batch, redoes an unfinished one, and readers never see files of a
batch that did not commit.

Counters (bad records per setting) are sums over those per-file rows, taken
when read, so they are exact at any time whatever the batch boundaries.  The
reject report needs a running byte offset inside each file, which a
streaming plan cannot window, so it runs the batch plan per micro-batch in
``foreachBatch`` and is made idempotent by its key.

Loads keep the order the files arrived in: a streamed file's cells carry its
arrival time as ``load_id``, so a restarted stream or another split into
batches stores the same versions in the same order.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.spec import ColumnSpec, check_separators
from cellar.functions.text import LINE_BREAK_PATTERN, drop_final_empty, epoch_micros_utc, literal_pattern, split_literal
from cellar.functions.workspace import fresh_folder
from cellar.operators import versions as V
from cellar.operators.cells import CELL_TYPE, cell_array, value_entries
from cellar.operators.fields import classify_records, record_error, split_fields, with_row_key
from cellar.plans import loads as L
from cellar.plans.loads import LoadTables
from cellar.plans.mappers import labelled_fields
from cellar.plans.stored import import_mapped_files, stored_tables
from cellar.sources.records import LATIN1, as_bytes_text, split_records, stored_text
from cellar.tables import CELL_COLS, CellTables


def delivered_files(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered-file rows under ``pattern`` (a folder or glob of Parquet files), as a stream."""
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _settings(files: DataFrame, settings: LoadTables) -> LoadTables:
    return settings.with_files(files)


def _sink(
    df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (), once: bool = True
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def start_import(
    files: DataFrame,
    settings: LoadTables,
    store: CellTables,
    checkpoint: str,
    name: str = "import",
    once: bool = True,
) -> StreamingQuery:
    """Import each arriving file into ``store``, exactly once.

    ``files`` is a stream of delivered-file rows; ``settings`` supplies
    ``load_specs`` and ``table_families``.  Skip-mode files write their good
    records, strict files all or nothing, as in the batch job.  Late files are
    simply later loads.  ``once=True`` processes what has landed and stops
    (run it again to resume); ``once=False`` keeps running.
    """
    cells = L.loaded_cells(_settings(files, settings))
    rows = store.stored_rows(
        cells.select(
            "table_name", *CELL_COLS, F.col("arrival").alias("load_id"), "arrival", "file_id", "record_no"
        ),
        load_id=0,
    )
    return _sink(rows, store.stream_sink(name), checkpoint, ("table_uid", "family"), once)


LANDED_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def landed_text_files(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    arrival: Column | None = None,
    number: Column | None = None,
) -> DataFrame:
    """Raw text files landing under ``folder``, as a stream of whole files.

    One row per file: ``path``, ``arrival`` (epoch microseconds), ``file_id``
    and ``body`` with one character for each byte, so no byte is lost.
    ``arrival`` and ``number`` take the first two from ``path``, for producers
    that name files by time and number; else they are the file's modification
    time and a hash of its path.  A file must fit in a row (2 GB).
    """
    reader = spark.readStream.format("binaryFile").schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    modified = epoch_micros_utc(F.col("modificationTime"), is_ntz=False)
    return reader.load(folder).select(
        "path",
        (modified if arrival is None else arrival).cast("long").alias("arrival"),
        (F.xxhash64("path") if number is None else number).cast("long").alias("file_id"),
        F.decode("content", LATIN1).alias("body"),
    )


def landed_records(files: DataFrame, spec: ColumnSpec, field_sep: str, record_sep: str, lines: bool = False) -> DataFrame:
    """Classified records of landed files, still with one character for each byte."""
    sep = None if lines else as_bytes_text(record_sep)
    records = split_records(files, record_sep=sep, lines=lines, keep=["path", "arrival", "file_id"])
    parsed = classify_records(split_fields(records, as_bytes_text(field_sep)), spec.width, spec.key_index)
    return with_row_key(parsed, spec.key_index)


def start_text_import(
    spark: SparkSession,
    folder: str,
    columns: str,
    store: CellTables,
    table: str,
    checkpoint: str,
    *,
    field_sep: str = "\t",
    record_sep: str = "\n",
    strip_until: str | None = None,
    on_bad: str = "skip",
    ts: int | None = None,
    lines: bool = False,
    name: str = "text-import",
    once: bool = True,
    max_files_per_trigger: int | None = None,
    arrival: Column | None = None,
    number: Column | None = None,
) -> StreamingQuery:
    """Import raw text files into ``table`` of ``store`` as they land, exactly once and byte for byte.

    The setting is checked before the stream starts.  Every file is one load,
    ordered by its arrival, then its number (see ``landed_text_files``); its
    cells get the version ``ts``, or the arrival in milliseconds.  In skip mode
    bad records are dropped; in strict mode (``on_bad="fail"``) a file holding
    a bad record writes nothing, and the stream goes on with the next files.
    ``start_text_rejects`` reports the bad records.
    """
    check_separators(field_sep, None if lines else record_sep, strip_until)
    spec = ColumnSpec.parse(columns).check(set(store.families(table)))
    files = landed_text_files(spark, folder, max_files_per_trigger, arrival, number)
    if on_bad == "fail":
        pattern = F.lit(LINE_BREAK_PATTERN) if lines else literal_pattern(as_bytes_text(record_sep))
        pieces = drop_final_empty(F.split(F.col("body"), pattern, -1))

        def is_bad(record):
            n_fields = F.size(split_literal(record, as_bytes_text(field_sep)))
            return record_error(n_fields, spec.width, spec.key_index).isNotNull()

        files = files.filter(~F.exists(pieces, is_bad))
    parsed = landed_records(files, spec, field_sep, record_sep, lines)
    cells = cell_array(F.col("fields"), value_entries(spec), as_bytes_text(strip_until))
    none = F.array().cast(f"array<{CELL_TYPE}>")
    out = parsed.select(
        "arrival", "file_id", "record_no", "row_key", F.inline(F.when(F.col("error").isNull(), cells).otherwise(none))
    )
    stamp = F.lit(ts).cast("long") if ts is not None else F.floor(F.col("arrival") / 1000).cast("long")
    rows = out.select(
        F.lit(table).alias("table_name"),
        stored_text(F.col("row_key")).alias("row_key"),
        "family",
        "qualifier",
        stamp.alias("ts"),
        stored_text(F.col("value")).alias("value"),
        F.col("arrival").alias("load_id"),
        "arrival",
        "file_id",
        "record_no",
    )
    return _sink(store.stored_rows(rows, load_id=0), store.stream_sink(name), checkpoint, ("table_uid", "family"), once)


def start_text_rejects(
    spark: SparkSession,
    folder: str,
    columns: str,
    out: str,
    checkpoint: str,
    *,
    field_sep: str = "\t",
    record_sep: str = "\n",
    lines: bool = False,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write the bad records of raw text files as they land, each once, to the Parquet folder ``out``.

    Columns: ``path``, ``record_no``, ``error``, ``value``; their number is the count of bad records so far.
    """
    check_separators(field_sep, None if lines else record_sep, None)
    files = landed_text_files(spark, folder, max_files_per_trigger)
    bad = landed_records(files, ColumnSpec.parse(columns).check(), field_sep, record_sep, lines).filter("error is not null")
    return _sink(bad.select("path", "record_no", "error", stored_text(F.col("value")).alias("value")), out, checkpoint, once=once)


def start_job_counts(
    files: DataFrame, settings: LoadTables, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append per-load counts (records, good, bad, cells) as each file arrives."""
    t = _settings(files, settings)
    counts = L.with_file_facts(L.valid_files(t))
    failed = (F.col("policy") == L.FAIL) & (F.col("n_bad") > 0)
    rows = counts.select(
        "file_id",
        "spec_id",
        "policy",
        F.col("n_records").alias("records"),
        (F.col("n_records") - F.col("n_bad")).alias("good_records"),
        F.col("n_bad").alias("bad_records"),
        F.when(failed, F.lit(0).cast("long")).otherwise(F.col("n_cells")).alias("cells"),
    )
    return _sink(rows, out, checkpoint, once=once)


def read_job_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per-load counts written so far."""
    return spark.read.parquet(out).select("file_id", "records", "good_records", "bad_records", "cells")


def read_bad_record_counts(spark: SparkSession, out: str, settings: LoadTables) -> DataFrame:
    """Bad-record counter per skip-mode setting, summed over the loads counted so far."""
    skip_specs = settings.valid_specs().filter(
        L.policy(F.col("on_bad")) == L.SKIP
    )
    per_spec = (
        spark.read.parquet(out)
        .filter(F.col("policy") == L.SKIP)
        .groupBy("spec_id")
        .agg(F.sum("bad_records").alias("bad_records"))
    )
    out_df = skip_specs.select("spec_id").join(per_spec, "spec_id", "left")
    return out_df.select("spec_id", F.coalesce("bad_records", F.lit(0)).cast("long").alias("bad_records"))


REJECT_SCHEMA = (
    "file_id BIGINT, path STRING, record_no INT, start_offset BIGINT, end_offset BIGINT, error STRING, value STRING"
)


def start_reject_report(
    files: DataFrame, settings: LoadTables, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Write each arriving file's skipped bad records, with byte offsets, under ``out``.

    Each micro-batch runs the batch reject report on its files and writes a
    folder named by the batch's number.  A batch that is redone after a failure
    replaces its folder, so every record is reported once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rejects = L.reject_report(_settings(batch, settings))
        rejects.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_reject_report(spark: SparkSession, out: str) -> DataFrame:
    """The reject report written so far, one row per bad record."""
    try:
        rows = spark.read.parquet(out)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], REJECT_SCHEMA)
        raise
    return rows.select(
        "file_id", "path", "record_no", "start_offset", "end_offset", "error", "value"
    )


def start_lookups(
    lookups: DataFrame, current: DataFrame, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Answer each arriving key lookup against ``current`` (resolved cells) and append the answers."""
    return _sink(V.lookup_cells(current, lookups), out, checkpoint, once=once)


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- jobs over a folder


def _files_pattern(folder: str) -> str:
    return f"{folder}/text_files*.parquet"


def start_reported_import(
    files: DataFrame, settings: LoadTables, store: CellTables, root: str, once: bool = True
) -> list[StreamingQuery]:
    """Import each arriving file, count its bad records and report them, each exactly once.

    The three streams keep their progress under ``root`` and resume from there.
    What they have done so far can be read at any time: the cells from
    ``store``, the counts with ``read_bad_record_counts`` from ``root/counts``,
    the bad records with ``read_reject_report`` from ``root/rejects``.
    """
    return [
        start_import(files, settings, store, f"{root}/checkpoint", once=once),
        start_job_counts(files, settings, f"{root}/counts", f"{root}/counted", once),
        start_reject_report(files, settings, f"{root}/rejects", f"{root}/reported", once),
    ]


def stop_after_batches(queries: list[StreamingQuery], batches: int) -> None:
    """Stop the streams once each has done that many batches.

    A stream stopped while it notes its first batch leaves a checkpoint that Spark refuses to resume.
    """
    while all(q.isActive for q in queries) and min(len(q.recentProgress) for q in queries) < batches:
        time.sleep(0.1)
    for query in queries:
        query.stop()
        if query.exception() is not None:
            raise query.exception()


#: Text in one landed file.  The task that imports a file sorts all its cells by folder.
LANDED_BYTES = 16 << 20


def land_files(text_files: DataFrame, out: str) -> None:
    """Write delivered-file rows to ``out`` as at least four files of bounded size, split by arrival."""
    size = text_files.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    text_files.repartitionByRange(max(4, -(-size // LANDED_BYTES)), "arrived_at").write.parquet(out)


def stream_and_upsert(spark: SparkSession, folder: str, root: str, stop_after: int | None = None) -> DataFrame:
    """Stream every delivered file of ``folder`` into a store holding its stored tables.

    The deliveries land as several files, split by arrival; bad records are
    counted and reported as they land.  With ``stop_after``, the streams are
    stopped once each has done that many batches and started again where they
    stopped.  Returns the current cells.
    """
    t = LoadTables.read(spark, folder)
    store = stored_tables(spark, t, f"{root}/tables")
    land_files(t.text_files, f"{root}/landing")
    if stop_after is not None:
        files = delivered_files(spark, f"{root}/landing", max_files_per_trigger=1)
        queries = start_reported_import(files, t, store, root, once=False)
        stop_after_batches(queries, stop_after)
    files = delivered_files(spark, f"{root}/landing", max_files_per_trigger=64)
    for query in start_reported_import(files, t, store, root):
        _await(query)
    return store.scan()


def import_stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import delivered files continuously on top of the stored tables and report bad records; current cells after the stream."""
    return stream_and_upsert(spark, folder, fresh_folder(spark, "stream-import"))


def import_restart_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Import delivered files, stop after the first batch, and resume: every file is applied once; current cells."""
    return stream_and_upsert(spark, folder, fresh_folder(spark, "resume"), stop_after=1)


def stream_import_job_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-load counts kept current as files stream in."""
    root = fresh_folder(spark, "stream-counts")
    t = LoadTables.read(spark, folder)
    files = delivered_files(spark, _files_pattern(folder), max_files_per_trigger=64)
    _await(start_job_counts(files, t, f"{root}/counts", f"{root}/checkpoint"))
    return read_job_counts(spark, f"{root}/counts")


def stream_bad_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bad-record counter per skip-mode setting, kept current as files stream in."""
    root = fresh_folder(spark, "stream-bad")
    t = LoadTables.read(spark, folder)
    files = delivered_files(spark, _files_pattern(folder), max_files_per_trigger=64)
    _await(start_job_counts(files, t, f"{root}/counts", f"{root}/checkpoint"))
    return read_bad_record_counts(spark, f"{root}/counts", t)


def stream_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """The reject report, appended as files stream in."""
    root = fresh_folder(spark, "stream-rejects")
    t = LoadTables.read(spark, folder)
    files = delivered_files(spark, _files_pattern(folder), max_files_per_trigger=64)
    _await(start_reject_report(files, t, f"{root}/rejects", f"{root}/checkpoint"))
    return read_reject_report(spark, f"{root}/rejects")


def stream_row_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Key lookups answered as they arrive against the stored tables' current cells.

    The stored tables do not change meanwhile, so their current cells are
    resolved once and written, and every micro-batch joins against that.
    """
    root = fresh_folder(spark, "stream-lookups")
    t = LoadTables.read(spark, folder)
    L.scan_table_current(t).write.parquet(f"{root}/current")
    current = spark.read.parquet(f"{root}/current")
    lookups = delivered_files(spark, f"{folder}/row_lookups*.parquet", max_files_per_trigger=64)
    _await(start_lookups(lookups, current, f"{root}/answers", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/answers")


def import_with_custom_mapper(spark: SparkSession, folder: str) -> DataFrame:
    """Import where a mapper turns records into cells (labelled fields keep their own names), and read every written cell back."""
    t = LoadTables.read(spark, folder)
    store = CellTables(spark, fresh_folder(spark, "mapped"))
    store.create_many(t.table_families)
    import_mapped_files(t, store, labelled_fields)
    return store.versions().select("table_name", "file_id", "record_no", "row_key", "family", "qualifier", "ts", "value")
