"""Field operators: split records into fields, name them, find the row key.

All of these are projections over the records frame, evaluated inside the
scan's stage with Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.spec import ColumnSpec
from cellar.functions.text import ColumnOrStr, split_literal

NO_DELIMITER = "No delimiter"
EXCESSIVE_COLUMNS = "Excessive columns"
NO_ROW_KEY = "No row key"


def _int(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def split_fields(records: DataFrame, field_sep: ColumnOrStr = "\t", value: str = "value") -> DataFrame:
    """Add ``fields``: the record split on the literal ``field_sep``, all pieces kept.

    Also adds ``n_fields``.  There is no quoting, escaping or trimming, and
    empty fields count, trailing ones too.
    """
    fields = split_literal(F.col(value), field_sep)
    return records.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def record_error(n_fields: Column, width: int | Column, key_index: int | Column) -> Column:
    """Why a record with ``n_fields`` fields is bad, or NULL when it is good.

    The first rule that holds wins: one field means there was no delimiter;
    more fields than spec entries is too many; too few to reach the key
    position means there is no key.  An empty key is still a key.
    """
    return (
        F.when(n_fields == 1, F.lit(NO_DELIMITER))
        .when(n_fields > _int(width), F.lit(EXCESSIVE_COLUMNS))
        .when(n_fields <= _int(key_index), F.lit(NO_ROW_KEY))
    )


def classify_records(parsed: DataFrame, width: int | Column, key_index: int | Column) -> DataFrame:
    """Add ``error`` to a frame with ``n_fields`` (see ``record_error``)."""
    return parsed.withColumn("error", record_error(F.col("n_fields"), width, key_index))


def with_row_key(parsed: DataFrame, key_index: int | Column) -> DataFrame:
    """Add ``row_key``, the field at ``key_index``, unmodified (NULL if absent)."""
    return parsed.withColumn("row_key", F.get(F.col("fields"), _int(key_index)))


def map_columns(parsed: DataFrame, spec: ColumnSpec | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wide form: ``row_key`` and one column per value entry, named ``family:qualifier``.

    A field the record lacks is NULL; an empty field is ``''``.  Address the
    columns with backticks, since names contain colons and may contain dots.
    """
    spec = ColumnSpec.parse(spec) if isinstance(spec, str) else spec
    fields = F.col("fields")
    cols = [F.get(fields, spec.key_index).alias("row_key")]
    cols += [F.get(fields, e.position).alias(e.name) for e in spec.values]
    return parsed.select(*keep, *cols)
