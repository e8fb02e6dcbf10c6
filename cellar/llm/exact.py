"""Exact duplicates: of equal texts, the row with the smallest id stays.

Texts are equal when they are identical after each run of ASCII white space
becomes one space.  Only digests are shuffled, never texts.  A Misra-Gries
summary finds the digests that many rows share; these are counted exactly and
their winners broadcast, so their rows are decided where they lie.  All other
digests meet in an ordinary shuffle, where no key is large any more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import id_and_text, let_workers_import, saved


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def merge_summary(counters: dict[bytes, int], more: dict[bytes, int], size: int) -> dict[bytes, int]:
    """Misra-Gries merge: add the counts, then take the largest one left out off all of them.

    Of n counted items, each count is too low by n / (size + 1) at most.
    """
    total = Counter(counters)
    total.update(more)
    if len(total) <= size:
        return dict(total)
    cut = sorted(total.values(), reverse=True)[size]
    return {k: v - cut for k, v in total.items() if v > cut}


def frequent_digests(digests: DataFrame, size: int) -> DataFrame:
    """(digest, estimate) of at most ``size`` digests, among them all of over 2 / size of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[bytes, int] = {}
        for batch in batches:
            counters = merge_summary(counters, Counter(batch.column(0).to_pylist()), size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counters), pa.binary()), pa.array(list(counters.values()), pa.int64())],
            names=["digest", "estimate"],
        )

    let_workers_import(digests.sparkSession)
    parts = digests.select("digest").mapInArrow(summarise, "digest binary, estimate long")
    # A digest that one row holds in every task is no heavy one; it needs no place here.
    return (
        parts.groupBy("digest").agg(F.sum("estimate").alias("estimate")).filter("estimate > 1")
        .orderBy(F.desc("estimate"), "digest").limit(size)
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", summary_size: int = 1000
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    A null text counts as empty.  Rows with a null id count in their group but
    are always kept, since no id could name them; ``keep_id`` is null if the
    whole group has none.  Repeated ids are one document: they stay or go
    together.  An empty table gives no rows.
    """
    digests = saved(
        id_and_text(docs, id_col, text_col).select(
            "doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")
        )
    )
    winner = (F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    heavy = frequent_digests(digests, summary_size).select("digest")
    # At most summary_size rows: small whatever the number of documents.
    winners = saved(digests.join(F.broadcast(heavy), "digest").groupBy("digest").agg(*winner))
    decided = digests.join(F.broadcast(winners), "digest")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti")
    settled = rest.join(rest.groupBy("digest").agg(*winner), "digest")
    return decided.unionByName(settled).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents whose id is not in the one column of ``dropped``; rows without an id stay."""
    gone = dropped.toDF("dropped_id_").distinct()
    return docs.join(gone, docs[id_col] == gone["dropped_id_"], "left_anti")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the copies that ``exact_duplicates`` drops; all columns stay."""
    return without(docs, exact_duplicates(docs, id_col, text_col).filter("not kept").select("doc_id"), id_col)
