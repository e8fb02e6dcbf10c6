"""cellar: load irregularly delimited text into keyed, versioned wide-column tables with Spark.

Records end at any literal separator, fields split on any literal
separator, a column spec maps fields to a row key and ``family:qualifier``
cells, and bad records are skipped, reported and counted or fail the load.
Cells go into versioned Parquet tables or key-sorted bulk files, and are read
back by scans, key lookups and row counts.
"""

__version__ = "0.1.0"

from cellar.functions.spec import ColumnSpec, SpecError
from cellar.plans.loads import LoadTables
from cellar.plans.text_import import TextImport, import_text
from cellar.sources.records import read_records, read_source, split_records, with_offsets
from cellar.tables import CellTables, TableError, read_bulk, write_bulk

__all__ = [
    "CellTables",
    "ColumnSpec",
    "LoadTables",
    "SpecError",
    "TableError",
    "TextImport",
    "import_text",
    "read_bulk",
    "read_records",
    "read_source",
    "split_records",
    "with_offsets",
    "write_bulk",
]
