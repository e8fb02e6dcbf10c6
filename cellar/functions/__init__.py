"""Column-level building blocks: literal splitting, column specs, join helpers."""

from cellar.functions.joins import bounded_broadcast
from cellar.functions.spec import ROW_KEY, ColumnSpec, SpecError, spec_entries
from cellar.functions.text import after_marker, epoch_millis_utc, literal_pattern, split_literal

__all__ = [
    "ROW_KEY",
    "ColumnSpec",
    "SpecError",
    "after_marker",
    "bounded_broadcast",
    "epoch_millis_utc",
    "literal_pattern",
    "spec_entries",
    "split_literal",
]
