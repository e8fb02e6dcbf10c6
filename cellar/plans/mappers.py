"""Imports with a custom mapper over delivered files, and the mappers this library brings along.

See ``operators.mapping`` for what a mapper gets and returns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import after_marker
from cellar.operators.mapping import Mapper, Record, RefusedRecord, map_records
from cellar.plans import loads as L
from cellar.plans.loads import LoadTables

UNLABELLED = "Unlabelled field"
NO_REVISION = "No revision line"
CONTROL_CHARACTER = "Control character"
#: U+0000 to U+001F but for tab, line feed and carriage return, and U+007F to U+009F.
CONTROLS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f]")


def labelled_fields(records: DataFrame) -> DataFrame:
    """Name each value field by its own label instead of by position.

    For settings with a label marker (``strip_until``), a field
    ``LABEL<marker>text`` becomes the cell ``family:label`` with value
    ``text``, where family is the setting's first value family and the label
    is lower-cased; a bare ``LABEL`` gives an empty value.  A field with an
    empty label marks the record bad.  Settings without a marker keep the
    positional mapping.
    """
    family = F.get(F.col("entries"), 0)["family"]
    values = F.filter(
        F.transform("fields", lambda f, i: F.struct(f.alias("f"), i.alias("i"))),
        lambda x: x["i"] != F.col("key_index"),
    )
    marker = F.col("strip_until")

    def label_pair(x):
        at = F.instr(x["f"], marker)
        name = F.when(at > 0, F.substring(x["f"], F.lit(1), at - 1)).otherwise(x["f"])
        return F.struct(F.lower(name).alias("q"), after_marker(x["f"], marker).alias("v"))

    label = F.transform(values, label_pair)
    positional = F.transform(
        F.filter("entries", lambda e: e["position"] < F.size("fields")),
        lambda e: F.struct(e["qualifier"].alias("q"), F.get(F.col("fields"), e["position"]).alias("v")),
    )
    pairs = F.when(marker.isNotNull(), label).otherwise(positional)
    with_pairs = records.select("origin", "row_key", family.alias("family"), pairs.alias("_p"))
    bad = F.exists("_p", lambda p: p["q"] == "")
    return with_pairs.select(
        "origin",
        "row_key",
        "family",
        F.when(bad, F.lit(UNLABELLED)).alias("error"),
        F.inline("_p"),
    ).select("origin", "row_key", "family", F.col("q").alias("qualifier"), F.col("v").alias("value"), "error")


def linked_titles(records: DataFrame) -> DataFrame:
    """One cell ``m:<title>`` for every distinct title that a revision record links to.

    The record's key is its line ``REVISION page revision title time editor
    editor-id``; the cell gets the title as its key and the revision as its
    value.  Linked titles stand in the field of ``m:main``, separated by spaces.
    A record with any other key line is refused, one without links gives no cell.
    """
    key = F.split("row_key", " ", -1)
    sound = (F.size(key) == 7) & (F.get(key, 0) == "REVISION") & ~F.array_contains(key, "")
    main = F.get(F.filter("entries", lambda e: (e["family"] == "m") & (e["qualifier"] == "main")), 0)["position"]
    text = F.get(F.col("fields"), main)
    text = F.when(F.col("strip_until").isNull(), text).otherwise(after_marker(text, F.col("strip_until")))
    titles = F.array_remove(F.array_distinct(F.split(F.coalesce(text, F.lit("")), " ", -1)), "")
    refused = F.array(F.lit(None).cast("string"))
    return records.select(
        "origin", F.get(key, 3).alias("row_key"), F.lit("m").alias("family"), F.get(key, 2).alias("value"),
        F.when(~sound, F.lit(NO_REVISION)).alias("error"), F.explode(F.when(sound, titles).otherwise(refused)).alias("qualifier"),
    )


def cells_of_mixed_encodings(record: Record) -> Iterator[tuple[str, str, str, str]]:
    """The cells of a record as clean text, for ``row_mapper``.

    A record that is valid UTF-8 is read as such, any other as Latin-1, so one
    key is one row key in both.  A record with a control character is refused.
    """
    try:
        record.value.decode()
        encoding = "utf-8"
    except UnicodeDecodeError:
        encoding = "latin-1"
    if CONTROLS.search(record.value.decode(encoding)):
        raise RefusedRecord(CONTROL_CHARACTER)
    fields = [field.decode(encoding) for field in record.fields]
    for entry in record.entries:
        if entry["position"] < len(fields):
            yield fields[record.key_index], entry["family"], entry["qualifier"], fields[entry["position"]]


def mapped_cells(records: DataFrame, mapper: Mapper) -> DataFrame:
    """What the mapper makes of the good records, with ``error`` also where it refuses none."""
    return map_records(records.filter(F.col("error").isNull()), mapper, ["file_id", "record_no"])


def refused_records(records: DataFrame, mapper: Mapper) -> DataFrame:
    """``file_id``, ``record_no`` and ``error`` of every record that the mapper refuses."""
    refused = mapped_cells(records, mapper).filter(F.col("error").isNotNull())
    return refused.groupBy("file_id", "record_no").agg(F.min("error").alias("error"))


def import_with_mapper(t: LoadTables, mapper: Mapper) -> DataFrame:
    """Cells the import writes when ``mapper`` builds them, with the usual stamp and policy.

    Columns: ``table_name``, ``file_id``, ``record_no``, ``row_key``,
    ``family``, ``qualifier``, ``ts``, ``value``, ``arrival``.
    """
    records = L.scan_valid_records(t).filter(F.col("bulk_output").isNull())
    files = L.valid_files(t).filter(F.col("bulk_output").isNull()).select("file_id", "target", "ts", "arrival")
    # A strict file fails on any bad record, found by the parse or by the mapper; only strict files are read for it.
    strict = records.filter(F.col("policy") == L.FAIL)
    parse_bad = strict.filter(F.col("error").isNotNull()).select("file_id")
    failed = parse_bad.unionByName(refused_records(strict, mapper).select("file_id")).distinct()
    cells = mapped_cells(records, mapper).filter(F.col("error").isNull()).join(failed, "file_id", "left_anti")
    return cells.join(files, "file_id").select(
        F.col("target").alias("table_name"),
        "file_id",
        F.col("record_no").cast("int"),
        "row_key",
        "family",
        "qualifier",
        "ts",
        "value",
        "arrival",
    )


def mapper_bad_counts(t: LoadTables, mapper: Mapper) -> DataFrame:
    """Bad records per skip-mode setting when ``mapper`` may reject records too."""
    records = L.scan_valid_records(t).filter(F.col("bulk_output").isNull() & (F.col("policy") == L.SKIP))
    parse_bad = records.filter(F.col("error").isNotNull()).select("spec_id")
    mapper_bad = refused_records(records, mapper).join(t.text_files.select("file_id", "spec_id"), "file_id").select("spec_id")
    counts = parse_bad.unionByName(mapper_bad).groupBy("spec_id").agg(F.count(F.lit(1)).alias("bad_records"))
    skip_specs = t.valid_specs().filter(L.policy(F.col("on_bad")) == L.SKIP).select("spec_id")
    out = skip_specs.join(counts, "spec_id", "left")
    return out.select("spec_id", F.coalesce("bad_records", F.lit(0)).cast("long").alias("bad_records"))


def mapper_reject_report(t: LoadTables, mapper: Mapper) -> DataFrame:
    """The reject report with the records that ``mapper`` refuses, each with its position and reason."""
    records = L.scan_valid_records(t).filter(F.col("bulk_output").isNull() & (F.col("policy") == L.SKIP))
    return L.reject_report(t, refused_records(records, mapper))
