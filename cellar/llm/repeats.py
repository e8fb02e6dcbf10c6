"""Passages that repeat across documents, found by prefix doubling over sampled positions.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id.  Names for the strings of 22 bytes at every
position are built by doubling: the name at a position and the one a string
further on give the name of the string twice as long.  Sorting all positions at
every doubling would move many times the corpus, so each string of ``LENGTH``
bytes is represented by the smallest name inside it.  Neighbouring strings
mostly share it, so they form one span, and equal strings always share it.

Spans are dealt out by name, packed: a row holds all spans that a batch of
documents has for one group of names, in a few bytes each.  Names that occur
once are done.  Whole spans that an earlier document holds too go at once.
Where spans of one name differ, which is at the ends of repeated passages,
their strings of full length are dealt out in the same way, so only equal
strings meet, however common a name is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import id_and_text, map_rows, saved

#: Has Spark remove the shuffle files of a query when it ends, instead of when the driver forgets it.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LENGTH = 50
NAMED = 22
#: Groups that all names are dealt to.  A task compares the names of one group at a time in memory.
CROWD = 1000
#: Spans that a task gathers before it deals them out.
GATHERED = 1 << 20
SPANS = "bucket int, count int, name binary, content binary, doc binary, start binary, size binary, known binary"
ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def saved_alone(df: DataFrame) -> DataFrame:
    """Like ``saved``; the shuffle files behind the rows, which can be larger than the corpus, go at once."""
    conf = df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, "false")
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        # A new query takes up the setting.
        return saved(df.select("*"))
    finally:
        conf.set(REMOVE_SHUFFLES, before)


def joint_name(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers."""
    name = ((first * ODD[0]) ^ (second + (first >> np.uint64(31)))) * ODD[1]
    return name ^ (name >> np.uint64(32))


def string_names(data: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` bytes from each position on, by doubling; the last two strings may overlap."""
    name = data.astype(np.uint64) + np.uint64(1)
    size = 1
    while size < length:
        step = min(size, length - size)
        name = joint_name(name[:-step], name[step:])
        size += step
    return name


def spans(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, start, end) of each run of neighbouring strings with the same smallest name."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    name = string_names(np.frombuffer(data, np.uint8), NAMED)
    size, wanted = 1, LENGTH - NAMED + 1
    while size < wanted:
        step = min(size, wanted - size)
        name = np.minimum(name[:-step], name[step:])
        size += step
    start = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
    return name[start], start, np.r_[start[1:], len(name)] + LENGTH - 1


def packed(values: np.ndarray) -> bytes:
    """The lowest byte of every 64-bit number, then the next ones, as far as any is set."""
    width = (int(values.view(np.uint64).max()).bit_length() + 7) // 8
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def unpacked(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``packed`` took."""
    out = np.zeros((count, 8), np.uint8)
    found = np.frombuffer(data, np.uint8).reshape(-1, count)
    out[:, : len(found)] = found.T
    return out.view(np.int64).ravel()


def dealt_spans(bucket: np.ndarray, name: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> list[tuple]:
    """Rows of ``SPANS`` for the spans of a batch of documents.

    ``known`` spans are also in an earlier document of the same batch.  They
    need no partner, so they go without a name to any group and never gather
    in one task, however common the passage.
    """
    if not len(name):
        return []
    order = np.lexsort((doc, content, name))
    new = np.r_[True, (name[order][1:] != name[order][:-1]) | (content[order][1:] != content[order][:-1])]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(name)), 0))]
    known = np.zeros(len(name), np.int64)
    known[order] = doc[order] > doc[first]
    gone = known == 1
    bucket = np.where(gone, (doc + start) % CROWD, bucket).astype(np.uint16)
    columns = np.where(gone, 0, name), np.where(gone, 0, content), doc, start, size, known
    order = np.argsort(bucket * np.uint16(2) + known.astype(np.uint16), kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    return [(int(bucket[a]), int(b - a), *(packed(c[a:b]) for c in columns)) for a, b in zip(cuts[:-1], cuts[1:])]


def dealt_in_parts(documents: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of ``SPANS`` from the columns of each document, for a bounded number of spans at a time."""
    parts, count = [], 0
    for columns in documents:
        parts.append(columns)
        count += len(columns[0])
        if count >= GATHERED:
            yield from dealt_spans(*map(np.concatenate, zip(*parts)))
            parts, count = [], 0
    if parts:
        yield from dealt_spans(*map(np.concatenate, zip(*parts)))


def named_spans(ids: list, texts: list) -> Iterator[tuple]:
    """Rows of ``SPANS`` for the spans of a batch of documents, by name."""
    groups, digest = np.uint64(CROWD), xxhash.xxh3_64_intdigest

    def columns(doc_id: int, data: bytes) -> tuple:
        name, start, end = spans(data)
        content = np.array([digest(data[a:b]) for a, b in zip(start.tolist(), end.tolist())], np.uint64)
        # Within a group 32 bits tell names apart; where they do not, contents differ and strings are compared.
        short = (name // groups) & np.uint64(0xFFFFFFFF)
        return (name % groups).astype(np.uint16), short, content, np.full(len(name), doc_id, np.int64), start, end - start

    return dealt_in_parts(columns(doc_id, text.encode()) for doc_id, text in zip(ids, texts))


def string_digests(rows: list, pieces: list) -> Iterator[tuple]:
    """Rows of ``SPANS`` for the strings of full length in the pieces of a batch of documents."""

    def columns(row: dict, own: list) -> tuple:
        lengths = np.array([len(piece) for piece in own])
        counts = lengths - LENGTH + 1
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(np.cumsum(lengths) - lengths, counts) + nth
        # Two strings of 32 bytes cover one of full length.
        half = string_names(np.frombuffer(b"".join(own), np.uint8), 32)
        first, second = half[at], half[at + LENGTH - 32]
        bucket = (joint_name(second, first) % np.uint64(CROWD)).astype(np.uint16)
        start = np.repeat(np.array(row["starts"]), counts) + nth
        doc, size = np.full(len(at), row["doc_id"], np.int64), np.full(len(at), LENGTH)
        return bucket, joint_name(first, second), np.zeros(len(at), np.uint64), doc, start, size

    return dealt_in_parts(columns(row, own) for row, own in zip(rows, pieces))


def shared_spans(group: pa.Table) -> pa.Table:
    """(doc_id, start, size) of the spans of one group that others share.

    A positive size: an earlier document has the whole span.  A negative one:
    spans of other documents have its name, but differ.
    """
    counts = group["count"].to_pylist()
    columns = ([unpacked(d, n) for d, n in zip(group[c].to_pylist(), counts)] for c in ("name", "content", "doc", "start", "size", "known"))
    name, content, doc, start, size, known = map(np.concatenate, columns)
    gone = known == 1
    found = [(doc[gone], start[gone], size[gone])]
    if not gone.all():
        name, content, doc, start, size = (c[~gone] for c in (name, content, doc, start, size))
        order = np.lexsort((doc, content, name))
        name, content, doc, start, size = (c[order] for c in (name, content, doc, start, size))
        new_name = np.r_[True, name[1:] != name[:-1]]
        new = new_name | np.r_[True, content[1:] != content[:-1]]
        whole = doc > doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
        at = np.flatnonzero(new_name)
        several = (np.add.reduceat(new, at, dtype=np.int64) > 1) & (np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at))
        differ = several[np.cumsum(new_name) - 1] & ~whole
        found += [(doc[whole], start[whole], size[whole]), (doc[differ], start[differ], -size[differ])]
    return pa.table(dict(zip(("doc_id", "start", "size"), map(np.concatenate, zip(*found)))))


def shared_by_document(dealt: DataFrame) -> DataFrame:
    """(doc_id, runs) with what ``shared_spans`` finds in rows of ``SPANS``, saved."""
    found = dealt.groupBy("bucket").applyInArrow(shared_spans, "doc_id long, start long, size long")
    # One number for a run takes a fifth of the space of a struct: the start, then 32 bits for the size.
    run = F.shiftleft("start", 32) + F.col("size")
    return saved_alone(found.select("doc_id", run.alias("run")).groupBy("doc_id").agg(F.collect_list("run").alias("runs")))


def run_bounds(runs: list[int]) -> list[tuple[int, int]]:
    """(start, size) of the numbers in ``runs``."""
    return [((run + (1 << 31)) >> 32, ((run + (1 << 31)) & 0xFFFFFFFF) - (1 << 31)) for run in runs]


def crowded_strings(pieces: DataFrame) -> DataFrame:
    """(doc_id, runs) of the strings in (row, pieces) that earlier documents hold too, for any number of pieces of one name."""
    return shared_by_document(map_rows(pieces, SPANS, lambda: string_digests))


def joined_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(start, end) runs without overlaps, in order, from (start, size) runs."""
    out: list[tuple[int, int]] = []
    for start, size in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], start + size)
        else:
            out.append((start, start + size))
    return out


def repeated_runs(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables of (doc_id, runs) with the repeated bytes in (doc_id, text); runs may overlap, those of negative size do not count."""
    shared = shared_by_document(map_rows(texts.filter("doc_id is not null"), SPANS, lambda: named_spans))

    def differing(ids: list, rows: list) -> Iterator[tuple]:
        for doc_id, row in zip(ids, rows):
            data = row["text"].encode()
            found = [(start, data[start : start - size]) for start, size in run_bounds(row["runs"]) if size < 0]
            if found:
                starts, own = zip(*found)
                yield {"doc_id": doc_id, "starts": starts}, own

    both = texts.join(shared, "doc_id").select("doc_id", F.struct("text", "runs"))
    pieces = map_rows(both, "row struct<doc_id: long, starts: array<long>>, pieces array<binary>", lambda: differing)
    return shared, crowded_strings(saved_alone(pieces))


def repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    ``kept_sha256`` is the digest of the bytes that stay.  A null text counts
    as empty.  Rows with a null id lose nothing and take nothing from others;
    rows that share an id are one document and should have the same text.
    """
    texts = id_and_text(docs, id_col, text_col)
    shared, strings = repeated_runs(texts)
    rows = texts.join(shared, "doc_id", "left").join(strings.withColumnRenamed("runs", "more"), "doc_id", "left").select(
        F.struct("doc_id", "runs", "more").alias("row"), "text"
    )

    def make():
        def cut(found: list, texts: list) -> Iterator[tuple]:
            for row, text in zip(found, texts):
                data, kept, at = text.encode(), hashlib.sha256(), 0
                found = run_bounds((row["runs"] or []) + (row["more"] or []))
                gone = joined_runs([(start, size) for start, size in found if size > 0])
                for start, end in gone:
                    kept.update(data[at:start])
                    at = end
                kept.update(data[at:])
                yield row["doc_id"], len(data), sum(b - a for a, b in gone), len(gone), kept.hexdigest()

        return cut

    return map_rows(rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", make)
