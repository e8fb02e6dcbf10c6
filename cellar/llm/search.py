"""Ranked lexical search: the best documents of a corpus for each of many queries.

Queries share terms, so their scores share sums.  Sets of terms that several
queries hold are mined first and become the nodes of a graph whose edges say
what is summed into what.  For a batch of documents each node is worked out
once, however many queries build on it; a query's score is the sum of the few
nodes that are left of it.

Each task keeps only the best documents of every query, so what is shuffled
does not grow with the texts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.common import id_and_text, let_workers_import

#: Terms of all queries, each query's own counted, that one pass over the documents looks for.
TERMS_PER_PASS = 20_000
#: Sums held at once and bytes of text split at once; both only bound memory.
SUMS_AT_ONCE = 4_000_000
BLOCK_BYTES = 4_000_000
#: Every byte that belongs to no term becomes a space, A to Z become lower case.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size: runs of ASCII letters, digits and all other characters."""
    folded, at = text.translate(FOLD), 0
    while len(folded) - at > BLOCK_BYTES and (end := folded.find(b" ", at + BLOCK_BYTES)) >= 0:
        yield folded[at:end].split()
        at = end
    yield folded[at:].split()


class SharedSums:
    """Which sums of terms the queries share, and how each query's score is put together from them.

    Nodes are numbered: first the terms, then the sums in an order in which
    each can be worked out from earlier ones.
    """

    def __init__(self, queries: Sequence[set[int]], n_terms: int):
        self.size = n_terms
        depth = [0] * n_terms
        self.levels: list[list[tuple[int, list[int]]]] = []
        users: dict[int, int] = {}  # for each node in use the queries that hold it, as bits
        for k, query in enumerate(queries):
            for term in query:
                users[term] = users.get(term, 0) | 1 << k

        def add(parts: list[int], held_by: int) -> int:
            level = max(depth[p] for p in parts)
            if level == len(self.levels):
                self.levels.append([])
            node = self.size
            self.levels[level].append((node, parts))
            depth.append(level + 1)
            self.size += 1
            users[node] = held_by
            for p in parts:
                users[p] &= ~held_by
            return node

        # Terms that exactly the same queries hold are one sum.
        together: dict[int, list[int]] = defaultdict(list)
        for term, held_by in sorted(users.items()):
            together[held_by].append(term)
        for held_by, same in together.items():
            if len(same) > 1 and held_by.bit_count() > 1:
                add(same, held_by)
        # Then, again and again, the two nodes that most queries hold together.
        pairs: Counter[tuple[int, int]] = Counter()
        for k in range(len(queries)):
            pairs.update(combinations(sorted(n for n, held_by in users.items() if held_by >> k & 1 and held_by.bit_count() > 1), 2))
        waiting = [(-count, *pair) for pair, count in pairs.items() if count > 1]
        heapify(waiting)
        while waiting:
            count, a, b = heappop(waiting)
            both = users[a] & users[b]
            if (now := both.bit_count()) < -count:
                if now > 1:
                    heappush(waiting, (-now, a, b))
                continue
            node = add([a, b], both)
            for other, held_by in users.items():
                if other != node and (common := (held_by & both).bit_count()) > 1:
                    heappush(waiting, (-common, other, node))
        self.of_query = [[n for n, held_by in users.items() if held_by >> k & 1] for k in range(len(queries))]

    def plan(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level the nodes it makes, all their parts in a row, and where each node's parts begin."""
        return [
            (np.array([n for n, _ in level]), np.concatenate([p for _, p in level]), starts([p for _, p in level]))
            for level in self.levels
        ]


def starts(lists: Sequence[Sequence[int]]) -> np.ndarray:
    return np.cumsum([0, *map(len, lists)])[:-1]


class Search:
    """Some queries with the corpus counts, ready to score documents; sent to the tasks."""

    def __init__(self, queries: list[tuple[int | None, set[bytes]]], documents: int, words: int, holders: dict[bytes, int]):
        # A query without a term that some document holds finds nothing.
        found = [(query_id, known) for query_id, held in queries if (known := held & holders.keys())]
        self.ids = [query_id for query_id, _ in found]
        self.number = {term: k for k, term in enumerate(sorted(holders))}
        self.documents, self.words = documents, words
        self.weight = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) for t in self.number], dtype=np.int64
        )
        sums = SharedSums([{self.number[t] for t in held} for _, held in found], len(self.number))
        self.size, self.plan = sums.size, sums.plan()
        self.last = np.concatenate([[], *sums.of_query]).astype(np.int64)
        self.last_starts = starts(sums.of_query)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """One row for each query, one column for each text."""
        number, counts, hits, lengths = self.number, [], [], []
        for text in texts:
            n, before = 0, len(hits)
            for part in terms(text):
                n += len(part)
                hits += [number[t] for t in part if t in number]
            counts.append(len(hits) - before)
            lengths.append(10 + 90 * n * self.documents // self.words)
        places, times = np.unique(
            np.array(hits, dtype=np.int64) * len(texts) + np.repeat(np.arange(len(texts)), counts), return_counts=True
        )
        term, text = places // len(texts), places % len(texts)
        sums = np.zeros((self.size, len(texts)), dtype=np.int64)
        sums[term, text] = self.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * np.array(lengths)[text]))
        for nodes, parts, begin in self.plan:
            sums[nodes] = np.add.reduceat(sums[parts], begin)
        return np.add.reduceat(sums[self.last], self.last_starts)


class Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.rows = np.zeros((3, 0), dtype=np.int64)  # query, score, document
        self.bar = np.ones(queries, dtype=np.int64)  # lower scores cannot enter any more

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, column = np.nonzero(scores >= self.bar[:, None])
        rows = np.hstack([self.rows, [query, scores[query, column], ids[column]]])
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        self.rows = rows[:, place < self.top]
        full = rows[:, place == self.top - 1]
        self.bar[full[0]] = full[1]


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """The queries with their terms, fetched in blocks of at most ``TERMS_PER_PASS`` terms; a longer query is alone."""
    block: list[tuple[int | None, set[bytes]]] = []
    for row in id_and_text(queries, id_col, text_col).orderBy("doc_id").toLocalIterator():
        held = {t for part in terms(row["text"].encode()) for t in part}
        if block and block[-1][0] == row["doc_id"]:
            block[-1][1].update(held)
            continue
        if block and sum(len(h) for _, h in block) + len(held) > TERMS_PER_PASS:
            yield block
            block = []
        block.append((row["doc_id"], held))
    if block:
        yield block


def count_terms(texts: DataFrame, wanted: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with any term, all their terms, and for each wanted term the documents that hold it."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, words, holders = 0, 0, Counter()
        for batch in batches:
            for text in batch.column("text"):
                n, held = 0, set()
                for part in terms(text.as_py()):
                    n += len(part)
                    held |= shared.value.intersection(part)
                documents, words = documents + (n > 0), words + n
                holders.update(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *holders], pa.binary()), pa.array([documents, *holders.values()], pa.int64()), pa.array([words] + [0] * len(holders), pa.int64())],
            names=["term", "documents", "words"],
        )

    parts = texts.select("text").mapInArrow(count, "term binary, documents long, words long")
    # One row for each wanted term, and one without a term for the whole corpus.
    found = {r[0] and bytes(r[0]): r[1:] for r in parts.groupBy("term").agg(F.sum("documents"), F.sum("words")).collect()}
    documents, words = found.pop(None, (0, 0))
    return documents, words, {term: holders for term, (holders, _) in found.items()}


def best_documents(
    docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents of the highest scores above 0 for each query: item_id, rank, doc_id, score.

    A term weighs floor(1000 ln((2N + 2) / (2 df + 1))), where df of the N
    documents with any term hold it.  A document that holds it tf times adds
    that weight times 10^9 tf / (1000 tf + 8 m); m is 10 plus 90 times the
    document's length over the mean length.  Divisions round down.

    Equal scores are ordered by document id; repeated ids are documents of
    their own, and a missing id comes last.  Null texts have no terms.  Rows of
    one query id are one query with the terms of all.  Without documents, or
    without queries, there are no rows.

    Texts are read twice for every ``TERMS_PER_PASS`` terms of the queries:
    once for the counts, once for the scores.
    """
    spark, schema = docs.sparkSession, "item_id long, doc_id long, score long"
    let_workers_import(spark)
    texts = id_and_text(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary").alias("text"))
    found = spark.createDataFrame([], schema)
    for block in query_blocks(queries, query_id_col, query_text_col):
        search = Search(block, *count_terms(texts, frozenset().union(*(held for _, held in block))))
        if search.ids:
            found = found.unionByName(score_texts(texts, search, top, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def score_texts(texts: DataFrame, search: Search, top: int, schema: str) -> DataFrame:
    """The best documents of each task for every query."""
    shared = texts.sparkSession.sparkContext.broadcast(search)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        best, step = Best(len(search.ids), top), max(1, SUMS_AT_ONCE // search.size)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for at in range(0, len(ids), step):
                best.add(search.scores(batch.column("text")[at : at + step].to_pylist()), ids[at : at + step])
        query, scores, found = best.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array([search.ids[q] for q in query], pa.int64()), pa.array(found, mask=found == NO_ID), pa.array(scores)],
            names=["item_id", "doc_id", "score"],
        )

    return texts.mapInArrow(score, schema)
