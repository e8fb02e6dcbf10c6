"""Records of large files whose separator can overlap itself, such as ``###`` or a blank line.

Spark divides large files into blocks.  In ``a####b`` the separator ``###`` is
the first three characters, but a task that starts at the second one cannot
know.  So files are read up to every single character that ends the separator,
which no border can cut, and each task settles what its block alone decides:
from the first place that no separator can cover, matches do not depend on what
came before.  Only the text around the borders, about two records of a block,
is put together across tasks and cut there.

The same reading counts every byte, which shows whether a file began with a
byte order mark, which Spark's reader leaves out, and whether it ended with the
last character of a separator.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.text import LATIN1
from cellar.functions.workspace import let_workers_import

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
LINE_BREAK = re.compile(rb"(\r\n|\r|\n)")
#: Endings of files that are decompressed as they are read, in one piece.
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"

CUT_SCHEMA = "path string, block long, file_size long, place long, value binary, end_bytes int, closed boolean, block_bytes long"
CUT_ARROW = pa.schema({
    "path": pa.string(), "block": pa.int64(), "file_size": pa.int64(), "place": pa.int64(), "value": pa.binary(),
    "end_bytes": pa.int32(), "closed": pa.bool_(), "block_bytes": pa.int64(),
})


def is_compressed(path: Column) -> Column:
    return path.rlike(COMPRESSED)


def any_byte_order_mark(spark: SparkSession, path: str | Sequence[str]) -> bool:
    """Whether some uncompressed file under ``path`` begins with a byte order mark; opens each file for three bytes."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def is_marked(name: str) -> bool:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        stream = file.getFileSystem(conf).open(file)
        try:
            return all(stream.read() == byte for byte in BYTE_ORDER_MARK)
        finally:
            stream.close()

    with ThreadPoolExecutor(32) as pool:
        return any(pool.map(is_marked, spark.read.text(path).inputFiles()))


class BlockCutter:
    """Cuts the text of one block, handed over in pieces, into records and the edges that other blocks decide."""

    def __init__(self, sep: bytes, lines: bool, begins_file: bool):
        self.sep, self.lines, self.begins_file = sep, lines, begins_file
        self.rest, self.size, self.place, self.settled = b"", 0, 0, False

    def first_end(self) -> int:
        """Where the first separator ends that is one whatever came before, or -1."""
        text, length = self.rest, len(self.sep)
        free = 0
        if not self.begins_file:
            free = length - 1
            while free + length < len(text) and (at := text.find(self.sep, free - length + 1, free + length)) >= 0:
                free = at + length
            if free + length >= len(text):
                return -1
        # The very last character may be missing in the file, so nothing is settled there.
        at = text.find(self.sep, free, len(text) - 1)
        return at + length if at >= 0 else -1

    def records(self, ended: Iterable[bytes]) -> list[tuple[bytes, int]]:
        """Each record with the length of what ends it; lines may also end at a lone carriage return."""
        if not self.lines:
            return [(record, len(self.sep)) for record in ended]
        found = []
        for record in ended:
            parts = LINE_BREAK.split(record + b"\n")
            found += [(value, len(end)) for value, end in zip(parts[:-1:2], parts[1::2])]
        return found

    def add(self, text: bytes) -> Iterator[tuple]:
        """(place, value, end_bytes, closed, block_bytes) of what is settled by now."""
        self.size += len(text)
        self.rest += text
        if not self.settled:
            end = self.first_end()
            if end < 0:
                return
            yield 0, self.rest[:end], None, True, None
            self.place = len(self.records([self.rest[: end - len(self.sep)]]))
            self.rest, self.settled = self.rest[end:], True
        *ended, rest = self.rest[:-1].split(self.sep)
        self.rest = rest + self.rest[-1:]
        for value, end_bytes in self.records(ended):
            yield self.place, value, end_bytes, None, None
            self.place += 1

    def close(self) -> tuple:
        return self.place, self.rest, None, False, self.size


def cut_blocks(batches: Iterable[pa.RecordBatch], sep: bytes, lines: bool) -> Iterator[pa.RecordBatch]:
    """Apply a cutter to every block among rows of (path, block, file_size, value), which lie in file order."""
    end, schema = sep[-1:], CUT_ARROW

    def batch_of(where: tuple, rows: list[tuple]) -> pa.RecordBatch:
        same = [pa.repeat(pa.scalar(v, schema.field(k).type), len(rows)) for k, v in enumerate(where)]
        columns = zip(*rows) if rows else [()] * 5
        return pa.RecordBatch.from_arrays([*same, *(pa.array(c, schema.field(3 + k).type) for k, c in enumerate(columns))], schema=schema)

    where, cutter = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        block, size = (batch.column(k).to_numpy() for k in (1, 2))
        path = batch.column(0).dictionary_encode().indices.to_numpy()
        change = np.flatnonzero((block[1:] != block[:-1]) | (path[1:] != path[:-1]) | (size[1:] != size[:-1])) + 1
        pieces = batch.column(3)
        for a, b in zip([0, *change.tolist()], [*change.tolist(), batch.num_rows]):
            here = (batch.column(0)[a].as_py(), int(block[a]), int(size[a]))
            if here != where:
                if cutter:
                    yield batch_of(where, [cutter.close()])
                where, cutter = here, BlockCutter(sep, lines, begins_file=here[1] == 0)
            yield batch_of(where, list(cutter.add(end.join(pieces[a:b].to_pylist()) + end)))
    if cutter:
        yield batch_of(where, [cutter.close()])


def joined_edges(cut: DataFrame) -> DataFrame:
    """The text between the settled parts of each file: path, file_size, block, place, body.

    Each row begins where a record does and ends with a separator or with the file.
    """
    order = Window.partitionBy("path").orderBy("block", "place")
    number = F.coalesce(F.count_if("closed").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edges = cut.filter("closed is not null").select(
        "*", number.alias("number"), F.sum("block_bytes").over(Window.partitionBy("path")).alias("read_bytes")
    )
    joined = edges.groupBy("path", "file_size", "number", "read_bytes").agg(
        F.array_sort(F.collect_list(F.struct("block", "place", F.decode("value", LATIN1).alias("text")))).alias("parts"),
        F.bool_or("closed").alias("closed"),
    ).withColumn("text", F.array_join("parts.text", ""))
    # One byte too many was counted for a last character that the file lacks, three too few for a mark left out.
    missing = F.col("file_size") - F.col("read_bytes")
    text = F.when(~F.col("closed") & missing.isin(-1, 2), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    mark = F.when((F.col("number") == 0) & (missing >= 2), BYTE_ORDER_MARK.decode("latin-1")).otherwise("")
    return joined.select(
        "path", "file_size", F.get("parts", 0)["block"].alias("block"), F.get("parts", 0)["place"].alias("place"),
        F.encode(F.concat(mark, text), LATIN1).alias("body"),
    )


def cut_files(spark: SparkSession, path: str | Sequence[str], sep: str, lines: bool, chosen: Column) -> DataFrame:
    """Every block of the ``chosen`` files under ``path``, cut into records and edges.

    These must be uncompressed and hold more than a byte order mark.

    Columns: path, block, file_size, place, value, end_bytes; of an edge also
    ``closed``, whether it ends with a settled separator, and on a block's last
    edge ``block_bytes``.
    """
    let_workers_import(spark)
    rows = spark.read.option("lineSep", sep[-1]).text(path).filter(chosen).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"), F.col("value").cast("binary").alias("value"),
    )
    return rows.mapInArrow(lambda batches: cut_blocks(batches, sep.encode(), lines), CUT_SCHEMA)
