"""Column specs: which field is the row key and which fields become which cells.

A spec is a comma-separated list such as ``HBASE_ROW_KEY,cf:cq,cf:cq2``.  Each
entry is trimmed of spaces and tabs; ``HBASE_ROW_KEY`` marks the row key
field; any other entry is ``family`` or ``family:qualifier``, split at the
first colon (``a:x:y`` is family ``a``, qualifier ``x:y``; a bare family has
the empty qualifier).  Field ``i`` of a record maps to entry ``i``.

The rules live here twice on purpose: ``ColumnSpec`` checks one spec given as
a Python string before a job starts, and ``spec_entries`` parses a whole table
of specs as a Spark job.  Both give the same entries and the same reasons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "HBASE_ROW_KEY"
TRIM_CHARS = " \t"

# Reasons a spec is refused, in the order they are checked.
EMPTY_SEPARATOR = "Empty separator"
ONE_KEY = "Must specify exactly one column as HBASE_ROW_KEY"
VALUE_COLUMNS = "One or more columns in addition to the row key are required"
DUPLICATE_COLUMN = "Duplicate column"
EMPTY_FAMILY = "Empty family"
UNKNOWN_TABLE = "Unknown table"
UNDECLARED_FAMILY = "Undeclared family"


class SpecError(ValueError):
    """An import setting that cannot run; ``reason`` is one of the constants above."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


@dataclass(frozen=True)
class Entry:
    position: int
    is_key: bool
    family: str | None
    qualifier: str | None

    @property
    def name(self) -> str:
        """Wide-column name ``family:qualifier``."""
        return f"{self.family}:{self.qualifier}"


@dataclass(frozen=True)
class ColumnSpec:
    """A parsed column spec."""

    entries: tuple[Entry, ...]

    @classmethod
    def parse(cls, text: str) -> ColumnSpec:
        out = []
        for pos, raw in enumerate(text.split(",")):
            entry = raw.strip(TRIM_CHARS)
            if entry == ROW_KEY:
                out.append(Entry(pos, True, None, None))
            else:
                family, _, qualifier = entry.partition(":")
                out.append(Entry(pos, False, family, qualifier))
        return cls(tuple(out))

    @property
    def width(self) -> int:
        return len(self.entries)

    @property
    def key_index(self) -> int:
        keys = [e.position for e in self.entries if e.is_key]
        if len(keys) != 1:
            raise SpecError(ONE_KEY)
        return keys[0]

    @property
    def values(self) -> tuple[Entry, ...]:
        return tuple(e for e in self.entries if not e.is_key)

    @property
    def families(self) -> list[str]:
        return sorted({e.family for e in self.values})

    def problem(self, declared: set[str] | None = None) -> str | None:
        """The first reason this spec cannot load into a table with ``declared`` families."""
        if sum(e.is_key for e in self.entries) != 1:
            return ONE_KEY
        if self.width < 2:
            return VALUE_COLUMNS
        seen = set()
        for e in self.values:
            if (e.family, e.qualifier) in seen:
                return DUPLICATE_COLUMN
            seen.add((e.family, e.qualifier))
        if any(e.family == "" for e in self.values):
            return EMPTY_FAMILY
        if declared is not None and any(e.family not in declared for e in self.values):
            return UNDECLARED_FAMILY
        return None

    def check(self, declared: set[str] | None = None) -> ColumnSpec:
        reason = self.problem(declared)
        if reason:
            raise SpecError(reason)
        return self


def check_separators(*seps: str | None) -> None:
    """Refuse empty separators before any file is read."""
    for sep in seps:
        if sep is not None and sep == "":
            raise SpecError(EMPTY_SEPARATOR)


def entry_columns(entry: Column) -> tuple[Column, Column, Column]:
    """``is_key``, ``family`` and ``qualifier`` of a trimmed spec entry column."""
    is_key = entry == F.lit(ROW_KEY)
    parts = F.split(entry, ":", 2)
    family = F.when(~is_key, F.get(parts, 0))
    qualifier = F.when(~is_key, F.coalesce(F.get(parts, 1), F.lit("")))
    return is_key, family, qualifier


def spec_entries(specs: DataFrame, columns: str = "columns", keep: tuple[str, ...] = ("spec_id",)) -> DataFrame:
    """One row per spec entry: ``keep``, ``position``, ``is_key``, ``family``, ``qualifier``."""
    exploded = specs.select(*keep, F.posexplode(F.split(F.col(columns), ",", -1)).alias("position", "raw"))
    entry = F.btrim(F.col("raw"), F.lit(TRIM_CHARS))
    is_key, family, qualifier = entry_columns(entry)
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        is_key.alias("is_key"),
        family.alias("family"),
        qualifier.alias("qualifier"),
    )
