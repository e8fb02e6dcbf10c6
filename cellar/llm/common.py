"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.workspace import checkpoint_root, let_workers_import


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later steps read them from there, also after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, so that other columns cannot clash; a null text is empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_rows(
    df: DataFrame, schema: str, make: Callable[[], Callable[[list, list], Iterable[tuple]]]
) -> DataFrame:
    """Apply Python code to batches of (doc_id, text) rows.

    ``make()`` runs once per task and returns a function of (ids, texts) that
    gives output tuples in the order of ``schema``.
    """
    let_workers_import(df.sparkSession)
    spark_schema = df.sparkSession.createDataFrame([], schema).schema
    names = spark_schema.names
    empty = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            rows = list(work(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            columns = list(zip(*rows)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=empty.field(i).type) for i, c in enumerate(columns)], names=names
            )

    return df.mapInArrow(run, spark_schema)
