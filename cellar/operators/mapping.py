"""User code in place of the record-to-cells step, with one interface for every import.

A mapper is a function from a DataFrame of good records to a DataFrame of
cells.  It gets, per record: ``origin``, which says where the record comes from
and is handed on unchanged; ``value`` and ``fields``, its text; ``row_key``;
and of the setting the ``entries`` (position, family and qualifier of each
value field), ``key_index``, ``strip_until`` and ``target``.

It returns ``origin``, ``row_key``, ``family``, ``qualifier``, ``value`` and, if
it refuses records, ``error``: the reason, on one row for each refused record.
The import keeps everything else: version stamps, the bad-record policy, the
counter and the reject report treat a refused record like any other bad one.

Write a mapper with DataFrame operations where they can express it, so that it
runs in the stage of the scan.  ``row_mapper`` makes one of plain Python code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from cellar.functions.workspace import let_workers_import

Mapper = Callable[[DataFrame], DataFrame]
CELL = ("row_key", "family", "qualifier", "value")


class RefusedRecord(ValueError):
    """Raised by row-wise user code for a record it does not accept; the message is the reason."""


class Record(NamedTuple):
    """One good record as row-wise user code gets it: bytes exactly as delivered."""

    value: bytes
    fields: list[bytes]
    key_index: int
    #: Position, family and qualifier of each value field.
    entries: list[dict]


def map_records(good: DataFrame, mapper: Mapper, place: Sequence[str]) -> DataFrame:
    """What ``mapper`` makes of the good records: ``place``, the cell columns and ``error``.

    ``place`` names the columns that say where a record comes from.  They are
    missing if the mapper does not hand on ``origin``.
    """
    mapped = mapper(good.withColumn("origin", F.struct(*place)))
    error = F.col("error") if "error" in mapped.columns else F.lit(None).cast("string")
    return mapped.select(*(["origin.*"] if "origin" in mapped.columns else []), *CELL, error.alias("error"))


def row_mapper(cells_of: Callable[[Record], Iterable[tuple]]) -> Mapper:
    """A mapper of Python code that sees one record at a time.

    ``cells_of`` gives (row key, family, qualifier, value) for each cell of a
    record, the key and the value as text or bytes, and raises
    ``RefusedRecord`` to refuse the record whole.  Records go through it in
    Arrow batches, in the tasks that scan them.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, taken = [], []
            for k, record in enumerate(zip(*(batch.column(c).to_pylist() for c in Record._fields))):
                try:
                    made = [(*(x.encode() if isinstance(x, str) else x for x in cell), None) for cell in cells_of(Record(*record))]
                except RefusedRecord as refusal:
                    made = [(None, None, None, None, str(refusal).encode())]
                rows += made
                taken += [k] * len(made)
            origin = batch.column("origin").take(pa.array(taken, pa.int64()))
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([origin, *(pa.array(c, pa.binary()) for c in columns)], names=["origin", *CELL, "error"])

    def mapper(records: DataFrame) -> DataFrame:
        let_workers_import(records.sparkSession)
        given = records.select(
            "origin", F.col("value").cast("binary").alias("value"), F.transform("fields", lambda f: f.cast("binary")).alias("fields"), "key_index", "entries"
        )
        schema = StructType([given.schema["origin"], *(StructField(c, BinaryType()) for c in (*CELL, "error"))])
        return given.mapInArrow(run, schema).select("origin", *(F.col(c).cast(StringType()).alias(c) for c in (*CELL, "error")))

    return mapper
