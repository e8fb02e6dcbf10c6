"""Import settings as data: parse and check a table of load specs with Spark.

Each row of ``load_specs`` is one import setting (column spec, separators,
bad-record policy, version stamp, sink).  Before any file is read, every
setting is checked against the declared families of its target table, and
only settings that pass are used by the import jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.spec import (
    DUPLICATE_COLUMN,
    EMPTY_FAMILY,
    EMPTY_SEPARATOR,
    ONE_KEY,
    UNDECLARED_FAMILY,
    UNKNOWN_TABLE,
    VALUE_COLUMNS,
    spec_entries,
)

ENTRY_STRUCT = "struct<position:int,family:string,qualifier:string>"


def parse_column_specs(load_specs: DataFrame) -> DataFrame:
    """One row per spec entry: ``spec_id``, ``position``, ``is_key``, ``family``, ``qualifier``.

    Invalid specs are parsed too; checking is ``check_load_specs``'s job.
    """
    return spec_entries(load_specs, keep=("spec_id",))


def declared_families(table_families: DataFrame) -> DataFrame:
    """Distinct ``(table_name, family)`` pairs; repeated declarations count once."""
    return table_families.select("table_name", "family").distinct()


def _spec_shapes(load_specs: DataFrame, table_families: DataFrame) -> DataFrame:
    """Per spec: entry counts, key position, value entries and undeclared families."""
    entries = spec_entries(load_specs, keep=("spec_id", "target"))
    declared = declared_families(table_families).select(
        F.col("table_name").alias("_t"), F.col("family").alias("_f"), F.lit(True).alias("_declared")
    )
    flagged = entries.join(
        declared, (F.col("target") == F.col("_t")) & (F.col("family") == F.col("_f")), "left"
    )
    value = ~F.col("is_key")
    value_entry = F.when(value, F.struct("position", "family", "qualifier"))
    return flagged.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("width"),
        F.sum(F.col("is_key").cast("int")).alias("n_keys"),
        F.min(F.when(F.col("is_key"), F.col("position"))).alias("key_index"),
        F.sum(value.cast("int")).alias("n_values"),
        F.size(F.array_distinct(F.collect_list(F.when(value, F.struct("family", "qualifier"))))).alias("n_distinct"),
        F.sum((value & (F.col("family") == "")).cast("int")).alias("n_empty_family"),
        F.sum((value & F.col("_declared").isNull()).cast("int")).alias("n_undeclared"),
        F.array_sort(F.collect_list(value_entry)).cast(f"array<{ENTRY_STRUCT}>").alias("entries"),
    )


def checked_specs(load_specs: DataFrame, table_families: DataFrame) -> DataFrame:
    """Every load spec with its settings, its parsed shape, ``valid`` and ``reason``."""
    shapes = _spec_shapes(load_specs, table_families)
    tables = declared_families(table_families).select(F.col("table_name").alias("target")).distinct()
    tables = tables.withColumn("_known", F.lit(True))
    specs = load_specs.join(shapes, "spec_id", "left").join(tables, "target", "left")
    reason = (
        F.when((F.col("record_sep") == "") | (F.col("field_sep") == ""), F.lit(EMPTY_SEPARATOR))
        .when(F.col("n_keys") != 1, F.lit(ONE_KEY))
        .when(F.col("width") < 2, F.lit(VALUE_COLUMNS))
        .when(F.col("n_distinct") < F.col("n_values"), F.lit(DUPLICATE_COLUMN))
        .when(F.col("n_empty_family") > 0, F.lit(EMPTY_FAMILY))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_TABLE))
        .when(F.col("n_undeclared") > 0, F.lit(UNDECLARED_FAMILY))
    )
    return specs.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_known")


def validate_load_specs(load_specs: DataFrame, table_families: DataFrame) -> DataFrame:
    """``spec_id``, ``valid`` and the first ``reason`` a spec is refused (NULL when valid)."""
    return checked_specs(load_specs, table_families).select("spec_id", "valid", "reason")


def valid_specs(load_specs: DataFrame, table_families: DataFrame) -> DataFrame:
    """Settings that pass every check, with ``width``, ``key_index`` and value ``entries``."""
    return checked_specs(load_specs, table_families).filter(F.col("valid"))
