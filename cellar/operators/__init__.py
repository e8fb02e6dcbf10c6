"""DataFrame-to-DataFrame operators of the load pipeline and of table reads."""

from cellar.operators.cells import strip_prefix, to_cells, to_rows, with_timestamp
from cellar.operators.fields import classify_records, map_columns, split_fields, with_row_key
from cellar.operators.validation import bad_records, count_bad_records, fail_on_bad_records, skip_bad_records
from cellar.operators.versions import (
    approx_count_rows,
    count_rows,
    current_cells,
    key_split_points,
    lookup_cells,
    lookup_values,
    wide_rows,
)

__all__ = [
    "approx_count_rows",
    "bad_records",
    "classify_records",
    "count_bad_records",
    "count_rows",
    "current_cells",
    "fail_on_bad_records",
    "key_split_points",
    "lookup_cells",
    "lookup_values",
    "map_columns",
    "skip_bad_records",
    "split_fields",
    "strip_prefix",
    "to_cells",
    "to_rows",
    "wide_rows",
    "with_row_key",
    "with_timestamp",
]
