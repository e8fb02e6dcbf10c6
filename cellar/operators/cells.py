"""Cell operators: turn good records into versioned cells or keyed row mutations.

A cell is ``(row_key, family, qualifier, ts, value)``.  Each value entry of
the spec at a position the record reaches gives one cell; a missing trailing
field gives none, an empty field gives an empty cell.  Cells are built with
``transform`` over the spec's entries and emitted with ``inline``, all inside
the scan's stage: no shuffle, no Python.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.spec import ColumnSpec
from cellar.functions.text import ColumnOrStr, after_marker

ENTRY_TYPE = "array<struct<position:int,family:string,qualifier:string>>"
CELL_TYPE = "struct<family:string,qualifier:string,value:string>"


def value_entries(spec: ColumnSpec | str) -> Column:
    """The spec's value entries as a literal array column, in position order."""
    spec = ColumnSpec.parse(spec) if isinstance(spec, str) else spec
    items = [
        F.struct(F.lit(e.position).alias("position"), F.lit(e.family).alias("family"), F.lit(e.qualifier).alias("qualifier"))
        for e in spec.values
    ]
    return F.array(*items).cast(ENTRY_TYPE)


def strip_value(value: Column, strip_until: ColumnOrStr | None) -> Column:
    """``value`` with its label stripped through the first ``strip_until``.

    A value without the marker becomes ``''``.  ``strip_until`` may be a
    per-row column where NULL means no stripping.
    """
    if strip_until is None:
        return value
    if isinstance(strip_until, str):
        return after_marker(value, strip_until)
    return F.when(strip_until.isNull(), value).otherwise(after_marker(value, strip_until))


def strip_prefix(wide: DataFrame, until: str, key: str = "row_key", keep: Sequence[str] = ()) -> DataFrame:
    """Strip the label through the first ``until`` from every value column of a wide frame.

    The key column and ``keep`` columns are left as they are; NULL (absent)
    stays NULL and a value without the marker becomes ``''``.
    """
    untouched = {key, *keep}
    return wide.select(
        *[F.col(f"`{c}`") if c in untouched else after_marker(F.col(f"`{c}`"), until).alias(c) for c in wide.columns]
    )


def cell_array(fields: Column, entries: Column, strip_until: ColumnOrStr | None = None) -> Column:
    """Array of ``struct(family, qualifier, value)``: one per entry the record reaches."""
    present = F.filter(entries, lambda e: e["position"] < F.size(fields))
    return F.transform(
        present,
        lambda e: F.struct(
            e["family"].alias("family"),
            e["qualifier"].alias("qualifier"),
            strip_value(F.get(fields, e["position"]), strip_until).alias("value"),
        ),
    )


def to_cells(
    parsed: DataFrame,
    entries: Column | ColumnSpec | str,
    strip_until: ColumnOrStr | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per cell of each record: ``keep``, ``row_key``, ``family``, ``qualifier``, ``value``.

    ``parsed`` needs ``fields`` and ``row_key`` and should hold good records
    only.  Records with equal keys are not merged.
    """
    if not isinstance(entries, Column):
        entries = value_entries(entries)
    return parsed.select(*keep, "row_key", F.inline(cell_array(F.col("fields"), entries, strip_until)))


def job_timestamp() -> int:
    """Wall-clock epoch milliseconds, read once when the job is built."""
    return int(time.time() * 1000)


def with_timestamp(cells: DataFrame, ts: int | Column | None = None) -> DataFrame:
    """Give every cell the version ``ts``; by default the clock, read once per job."""
    value = F.lit(job_timestamp() if ts is None else ts) if not isinstance(ts, Column) else ts
    return cells.withColumn("ts", value.cast("long"))


def to_rows(
    parsed: DataFrame,
    entries: Column | ColumnSpec | str,
    ts: int | Column | None = None,
    strip_until: ColumnOrStr | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One keyed row per record: ``row_key``, ``ts`` and its ``cells`` nested in spec order.

    This is the row-mutation form of ``to_cells``; equal keys stay separate rows.
    """
    if not isinstance(entries, Column):
        entries = value_entries(entries)
    stamp = ts if isinstance(ts, Column) else F.lit(job_timestamp() if ts is None else ts)
    cells = cell_array(F.col("fields"), entries, strip_until).cast(f"array<{CELL_TYPE}>")
    return parsed.select(*keep, "row_key", stamp.cast("long").alias("ts"), cells.alias("cells"))
