"""Near-duplicates by SimHash fingerprints and distances to reference fingerprints.

Each distinct fingerprint gets a table of its Hamming distances to fixed
reference fingerprints.  By the triangle inequality two fingerprints within
``max_bits`` differ by no more than that in any entry, so most pairs are
discarded by their tables and only the rest are compared bit by bit.

Distances to references bunch around half the bits, whatever the references
are, so the tables alone would leave every pair to be looked at.  Pairs are
therefore formed only where two pieces of the fingerprints agree: of
``max_bits`` + 2 pieces, at least two are free of differences.  No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import id_and_text, map_rows, saved
from cellar.llm.exact import without
from cellar.llm.graph import components

REFERENCES = 8
BLOCK = 1 << 16


def fingerprint(text: str, words: int) -> int:
    """The SimHash of all shingles of ``words`` words, as a signed 64-bit integer.

    ASCII letters count as lower case and ASCII white space separates words.
    A bit is 1 if it is set in over half of the shingles' hashes.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    starts = [0, *accumulate(len(w) + 1 for w in found)]
    ends = starts[min(words, len(found)) :]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), BLOCK):
        hashes = [digest(joined[a : b - 1], 42) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    def make():
        def work(ids: list, texts: list) -> Iterator[tuple]:
            for doc_id, text in zip(ids, texts):
                yield doc_id, fingerprint(text, words)

        return work

    return map_rows(id_and_text(docs, id_col, text_col), "doc_id long, fingerprint long", make)


def reference_distances(fingerprint_: Column) -> Column:
    """Distances to the reference fingerprints, one byte each."""
    entries = (
        F.shiftleft(F.bit_count(fingerprint_.bitwiseXOR(F.xxhash64(F.lit(k)))).cast("long"), 8 * k)
        for k in range(REFERENCES)
    )
    return reduce(Column.bitwiseOR, entries)


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): ``node`` of every two rows of (node, fingerprint) whose fingerprints differ in at most ``max_bits`` bits."""
    count = max_bits + 2
    edges = [64 * k // count for k in range(count + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    chosen = list(combinations(range(count), 2))
    fp = F.col("fingerprint")
    keys = F.array(
        *(
            F.struct(
                F.xxhash64(F.lit(k), fp.bitwiseAND(F.lit(signed[i] | signed[j]))).alias("key"),
                # The pieces that an earlier choice would have used.
                F.lit(sum(1 << p for p in range(j) if p != i)).alias("earlier"),
            )
            for k, (i, j) in enumerate(chosen)
        )
    )
    rows = distinct.select("node", "fingerprint", reference_distances(fp).alias("distances"), F.inline(keys))
    a, b = rows.alias("a"), rows.drop("earlier").alias("b")

    def entry(side: str, k: int) -> Column:
        return F.shiftright(F.col(f"{side}.distances"), 8 * k).bitwiseAND(F.lit(255))

    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    tables_near = [F.abs(entry("a", k) - entry("b", k)) <= max_bits for k in range(REFERENCES)]
    # A pair that agrees in several choices of pieces is reported for the first of them alone.
    first_choice = [
        (F.col("a.earlier").bitwiseAND(F.lit(1 << p)) == 0) | (differ.bitwiseAND(F.lit(signed[p])) != 0)
        for p in range(count)
    ]
    conditions = [
        F.col("a.key") == F.col("b.key"), F.col("a.fingerprint") < F.col("b.fingerprint"),
        *tables_near, F.bit_count(differ) <= max_bits, *first_choice,
    ]
    return a.join(b, reduce(Column.__and__, conditions)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(
    docs: DataFrame, words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that links reach.
    A text with fewer words is one shingle; one without words, null included,
    has fingerprint zero and is linked like any other.  Rows with a null id
    link nothing and belong to the component of their fingerprint, if any.
    """
    found = saved(fingerprints(docs, words, id_col, text_col))
    distinct = saved(found.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = components(close_pairs(distinct, max_bits))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return found.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with one of each group of near-duplicates, the one with the smallest id; all columns stay."""
    found = near_duplicates(docs, words, max_bits, id_col, text_col)
    return without(docs, found.filter("doc_id != component_id").select("doc_id"), id_col)
