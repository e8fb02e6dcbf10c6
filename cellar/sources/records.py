"""Record scans: turn delivered files into records.

A file is one row holding its whole text (``body``).  Splitting it into
records is a single projection plus ``posexplode``: no shuffle, and the file
never leaves the task that read it.  A separator may be one string for every
file or a per-row column, so files of different import settings are split in
the same pass.

Two record sources exist:

* the separator source: records end at a literal separator of one or more
  characters, which is removed;
* the line source: records end at ``\\n``, ``\\r\\n`` or a lone ``\\r``.

In both, the text after the last separator is a record, a separator at the
very end of a file adds no empty record, and an empty file has no records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.text import LATIN1, LINE_BREAK_PATTERN, ColumnOrStr, drop_final_empty, literal_pattern
from cellar.sources.blocks import BYTE_ORDER_MARK, any_byte_order_mark, cut_files, is_compressed, joined_edges


def _as_col(value: ColumnOrStr | bool) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _split_pattern(record_sep: ColumnOrStr | None, lines: bool | Column) -> Column:
    if lines is True:
        return F.lit(LINE_BREAK_PATTERN)
    if record_sep is None:
        raise ValueError("the separator source needs a record separator")
    sep_pattern = literal_pattern(record_sep)
    if lines is False:
        return sep_pattern
    return F.when(lines, F.lit(LINE_BREAK_PATTERN)).otherwise(sep_pattern)


def split_records(
    files: DataFrame,
    *,
    body: str = "body",
    record_sep: ColumnOrStr | None = "\n",
    lines: bool | Column = False,
    keep: Sequence[str] = (),
    binary: bool = False,
    with_ends: bool = False,
) -> DataFrame:
    """One row per record of every file row in ``files``.

    Returns ``keep`` columns, ``record_no`` (0-based position in its file) and
    ``value``.  ``binary=True`` returns ``value`` as the record's exact bytes:
    the body is viewed as ISO-8859-1 so each byte is one character, split on
    the separator's UTF-8 bytes, and encoded back, so no byte is replaced.
    ``with_ends=True`` adds ``end_bytes``, the byte length of the separator or
    line break that ends the record (0 for a last record nothing ends).
    """
    text = F.col(body)
    sep = _as_col(record_sep) if record_sep is not None else None
    if binary:
        raw_bytes = text if dict(files.dtypes)[body] == "binary" else text.cast("binary")
        text = F.decode(raw_bytes, LATIN1)
        if sep is not None:
            sep = F.decode(F.encode(sep, "UTF-8"), LATIN1)
    pattern = _split_pattern(sep if sep is not None else None, lines)
    raw = F.split(text, pattern, -1)
    kept = drop_final_empty(raw)

    cols = [F.col(c) for c in keep]
    if not with_ends:
        out = files.select(*cols, F.posexplode(kept).alias("record_no", "value"))
    else:
        # Breaks are only needed for the line source, where they vary.
        breaks = (
            F.regexp_extract_all(text, F.lit(LINE_BREAK_PATTERN), 0)
            if lines is not False
            else F.array().cast("array<string>")
        )
        if isinstance(lines, Column):
            breaks = F.when(lines, breaks).otherwise(F.array().cast("array<string>"))
        zipped = F.arrays_zip(kept.alias("value"), breaks.alias("brk"))
        sep_bytes = F.octet_length(sep) if sep is not None else F.lit(0)
        if binary and sep is not None:
            sep_bytes = F.char_length(sep)
        # Per-file values are computed below the explode, so no expression
        # over the whole body is evaluated again for each record.
        per_file = files.select(
            *cols,
            F.size(raw).alias("_pieces"),
            sep_bytes.alias("_sep_bytes"),
            _as_col(lines).alias("_lines"),
            zipped.alias("_zipped"),
        )
        out = per_file.select(
            *keep, "_pieces", "_sep_bytes", "_lines", F.posexplode("_zipped").alias("record_no", "_rec")
        )
        brk_len = F.char_length("_rec.brk") if binary else F.octet_length("_rec.brk")
        end_bytes = F.when(F.col("_lines"), F.coalesce(brk_len, F.lit(0))).otherwise(
            F.when(F.col("record_no") < F.col("_pieces") - 1, F.col("_sep_bytes")).otherwise(F.lit(0))
        )
        out = out.select(*keep, "record_no", F.col("_rec.value").alias("value"), end_bytes.alias("end_bytes"))
    if binary:
        out = out.withColumn("value", F.encode("value", LATIN1))
    return out


def with_offsets(records: DataFrame, file_key: str | Sequence[str] = "file_id", carry: Sequence[str] = ()) -> DataFrame:
    """Add each record's byte range in its file: ``start_offset``, ``end_offset``.

    ``records`` needs ``record_no``, ``value`` and ``end_bytes`` (from
    ``split_records(..., with_ends=True)``).  Offsets are a running sum of
    record and separator lengths in record order.  Only the narrow columns
    (key, ``record_no``, lengths and ``carry``) go through the window's
    shuffle, never the record text unless it is carried on purpose.
    """
    keys = [file_key] if isinstance(file_key, str) else list(file_key)
    span = (F.octet_length("value") + F.col("end_bytes")).cast("long")
    narrow = records.select(*keys, "record_no", span.alias("_span"), *carry)
    w = Window.partitionBy(*keys).orderBy("record_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum("_span").over(w)
    return narrow.select(
        *keys, "record_no", (end - F.col("_span")).alias("start_offset"), end.alias("end_offset"), *carry
    )


def read_text_files(spark: SparkSession, path: str | Sequence[str], binary: bool = False) -> DataFrame:
    """Read each file under ``path`` whole: one row per file with ``path`` and ``body``.

    ``binary=True`` reads raw bytes (``binaryFile``), for byte-exact records of
    files that are not valid UTF-8.  A file must fit in one task's memory.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if binary:
        df = spark.read.format("binaryFile").load(paths)
        return df.select(F.col("path"), F.col("content").alias("body"))
    df = spark.read.text(paths, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def overlaps_itself(separator: str) -> bool:
    """Whether an end of the separator is also a beginning of it, as in ``###`` or ``abca``."""
    return any(separator.startswith(separator[k:]) for k in range(1, len(separator)))


def read_records(
    spark: SparkSession,
    path: str | Sequence[str],
    record_sep: str = "\n",
    *,
    whole_files: bool = True,
    binary: bool = False,
    lines: bool = False,
) -> DataFrame:
    """Records of every file under ``path``, ended by the literal ``record_sep``.

    Returns ``path``, ``record_no`` and ``value``.  With ``whole_files=True``
    (the default) each file is read whole and split exactly, for any
    separator.  ``whole_files=False`` splits inside files in parallel with
    Spark's own ``lineSep`` reader, for files too large for one task.  That is
    exact only for separators that cannot overlap themselves, such as ``#`` or
    ``<EOR>``; others, such as ``###``, are refused.  It numbers records
    with a per-file sequence instead of ``record_no``.
    """
    if lines and not whole_files:
        raise ValueError("the line source is read whole")
    if whole_files:
        files = read_text_files(spark, path, binary=binary)
        return split_records(files, record_sep=None if lines else record_sep, lines=lines, keep=["path"], binary=binary)
    if not record_sep:
        raise ValueError("a separator must not be empty")
    if overlaps_itself(record_sep):
        raise ValueError("a separator that can overlap itself needs whole_files=True")
    df = spark.read.option("lineSep", record_sep).text(path if isinstance(path, str) else list(path))
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value"),
    )


def as_bytes_text(text: str | None) -> str | None:
    """``text`` with one character for each of its UTF-8 bytes, as ``scan_records`` gives records."""
    return None if text is None else text.encode().decode("latin-1")


def stored_text(value: Column) -> Column:
    """The string whose bytes are the characters of ``value``, also where they are not valid UTF-8."""
    return F.encode(value, LATIN1).cast("string")


SCANNED = ["path", "block", "place", "value", "end_bytes", "file_size"]


def scan_records(
    spark: SparkSession, path: str | Sequence[str], record_sep: str | None, whole_bytes: int = 32 << 20
) -> DataFrame:
    """Byte-exact records of files of any size, ended by ``record_sep`` (None: by line breaks).

    Columns: ``path``; ``block``, the offset of the part of the file that one
    task read; ``place``, which orders the records of a block; ``value``, with
    one character per byte; ``end_bytes``, the length of what ends a record;
    ``file_size``, NULL for compressed files.  Large files are read by many tasks.

    Files are read once and nothing is shuffled, but for one case: where the
    separator can overlap itself, as ``###`` can, or some file begins with a
    byte order mark, files of over ``whole_bytes`` are read twice and the text
    around their block borders is shuffled (see ``sources.blocks``).  In that
    case a compressed file must fit in a row (2 GB).  Otherwise the last record
    of a compressed file is taken to end with a separator.
    """
    end = record_sep or "\n"
    if overlaps_itself(end) or any_byte_order_mark(spark, path):
        return _scan_settled(spark, path, end, record_sep is None, whole_bytes)
    value, size = F.decode(F.col("value").cast("binary"), LATIN1), len(end.encode())
    rows = spark.read.option("lineSep", end).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        value.alias("value"), F.lit(size).alias("end_bytes"),
        F.when(~is_compressed(F.col("_metadata.file_path")), F.col("_metadata.file_size")).alias("file_size"),
    )
    if record_sep is None:
        # A lone \r ends a line too, and one before \n belongs to the same break.
        pair = F.col("value").endswith("\r")
        inner = F.split(F.when(pair, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")), "\r", -1)
        rows = rows.select("path", "block", "file_size", pair.alias("_pair"), F.size(inner).alias("_n"), F.posexplode(inner).alias("_i", "value"))
        both = F.col("_pair") & (F.col("_i") == F.col("_n") - 1)
        rows = rows.withColumn("end_bytes", F.when(both, 2).otherwise(1))
    return rows.withColumn("place", F.monotonically_increasing_id()).select(*SCANNED)


def _scan_settled(spark: SparkSession, path: str | Sequence[str], sep: str, lines: bool, whole_bytes: int) -> DataFrame:
    """The records of ``scan_records`` where block borders or the first bytes of a file need care."""
    name, size, start = F.col("_metadata.file_path"), F.col("_metadata.file_size"), F.lit(0).cast("long")
    # Blocks are read up to the separator's last character, which must be one byte for that.
    large = ~is_compressed(name) & (size > max(whole_bytes, len(BYTE_ORDER_MARK))) if sep[-1].isascii() else F.lit(False)
    bodies = spark.read.text(path, wholetext=True).filter(~large).select(
        name.alias("path"), F.when(~is_compressed(name), size).alias("file_size"), start.alias("block"), start.alias("place"),
        F.col("value").cast("binary").alias("body"),
    )
    cut = cut_files(spark, path, sep, lines, large)
    records = split_records(
        bodies.unionByName(joined_edges(cut)), record_sep=None if lines else sep, lines=lines,
        keep=["path", "block", "place", "file_size"], binary=True, with_ends=True,
    ).withColumn("place", F.col("place") + F.col("record_no"))
    records = records.select(*SCANNED).unionByName(cut.filter("closed is null").select(*SCANNED))
    return records.withColumn("value", F.decode("value", LATIN1))


def locate_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``path``, ``record_no``, ``start_offset``, ``end_offset`` and ``carry`` of scanned records.

    Lengths are summed inside each block, then over the blocks of a file, so
    no task sorts more than one block.  Only narrow columns and ``carry`` are
    shuffled.
    """
    span = (F.length("value") + F.col("end_bytes")).cast("long")
    narrow = records.select("path", "block", "place", "file_size", span.alias("_span"), *carry)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = narrow.groupBy("path", "block").agg(F.sum("_span").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    blocks = blocks.select(
        "path", "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_bytes", "_rows")]
    )
    inside = Window.partitionBy("path", "block").orderBy("place")
    placed = narrow.withColumns({
        "_end": F.sum("_span").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_no": F.row_number().over(inside),
    }).join(blocks, ["path", "block"])
    end = F.col("_bytes") + F.col("_end")
    return placed.select(
        "path", (F.col("_rows") + F.col("_no") - 1).alias("record_no"), (end - F.col("_span")).alias("start_offset"),
        F.least(end, "file_size").alias("end_offset"), *carry,
    )


def read_source(spark: SparkSession, path: str, format: str = "text", column: str = "value", **options) -> DataFrame:
    """Records from any Spark data source: each row's ``column`` is one record.

    This is the pluggable-source hook: the default ``text`` format gives plain
    lines (Spark ends them at ``\\n``, ``\\r\\n`` or ``\\r``), and any other
    format whose rows carry the record text works the same way.  Records keep
    their source order through ``seq``.
    """
    df = spark.read.format(format).options(**options).load(path)
    meta = F.col("_metadata.file_path") if format in ("text", "csv", "json", "parquet", "orc") else F.lit(None)
    return df.select(
        meta.cast("string").alias("path"),
        F.monotonically_increasing_id().alias("seq"),
        F.col(column).cast("string").alias("value"),
    )


def read_input_format(
    spark: SparkSession, path: str, input_format: str, key_class: str = "org.apache.hadoop.io.LongWritable",
    value_class: str = "org.apache.hadoop.io.Text", **conf: str,
) -> DataFrame:
    """Records from any Hadoop input format, named by its class: ``path``, ``seq``, ``key`` and ``value`` (bytes).

    ``conf`` holds the format's own settings.  Values of class ``BytesWritable``
    keep every byte; those of class ``Text`` must be valid UTF-8.  Records pass
    through Python, so prefer a Spark source where there is one.
    """
    pairs = spark.sparkContext.newAPIHadoopFile(path, input_format, key_class, value_class, conf=conf)

    def as_row(pair: tuple) -> tuple[str | None, bytes]:
        key, value = pair
        return None if key is None else str(key), value.encode() if isinstance(value, str) else bytes(value)

    rows = spark.createDataFrame(pairs.map(as_row), "key string, value binary")
    return rows.select(F.input_file_name().alias("path"), F.monotonically_increasing_id().alias("seq"), "key", "value")
