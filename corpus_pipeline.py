"""From raw documents to token ids: good, distinct and clean documents only.

Each stage is a function of (spark, docs, folder), where ``folder`` holds the
tables of labels and benchmark items.  ``run`` writes what a stage returns as
Parquet under the shared checkpoint folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.functions.workspace import fresh_folder
from cellar.llm.bpe import encode_documents
from cellar.llm.common import table
from cellar.llm.decontaminate import drop_leaks
from cellar.llm.exact import drop_exact_duplicates
from cellar.llm.quality import drop_low_quality
from cellar.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that the quality model rejects."""
    return drop_low_quality(docs, table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    return drop_near_duplicates(docs, words=4, max_bits=4)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold benchmark items."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document left."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near-duplicates", keep_dissimilar),
    ("benchmark decontamination", keep_unleaked),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, out = table(spark, folder, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
