"""Benchmark passages in documents, also slightly changed ones.

An item and a passage match when few enough words have to be inserted, deleted
or replaced.  Cut an item into one more block than that many edits: one block
must be intact in any match, so only item-sized windows around such blocks are
looked at.  From the block outwards, to both sides, the CGK random walk turns
the words of the window into a longer sequence in which edits show as plain
differences; the window stays if it agrees with the item in all sampled places
of at least one repetition.  What is left is settled by the exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import id_and_text, let_workers_import, map_rows

#: Places of the walk that one repetition compares.
SAMPLED = 3
#: Words that a walk reads on each side of the block.  Further out, walks that edits have parted seldom meet again.
REACH = 16
#: Chance that one place agrees in a passage with as many edits as are allowed, whatever its length (see the tests).
AGREEMENT = 0.45
#: Characters of benchmark items that one pass over the documents looks for.
CHARACTERS_PER_PASS = 32 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def edits_allowed(words: int, similarity: float) -> int:
    return int(words * (1 - similarity) + 1e-9)


def edit_distance_inside(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn the item into some part of ``words``, and where that part ends."""
    row = np.zeros(len(words) + 1, dtype=np.int64)
    steps = np.arange(len(words) + 1)
    for k, word in enumerate(item, 1):
        down = np.minimum(row[1:] + 1, row[:-1] + (words != word))
        row = np.minimum.accumulate(np.r_[k, down] - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def outwards(padded: np.ndarray, first: np.ndarray, last: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The words behind and ahead of each block, from its edges outwards: (blocks, 2, REACH + 1), zero past the window.

    ``padded`` holds ``REACH`` zeros at each end, which the positions leave out.
    """
    step = np.arange(REACH + 1)
    ahead = np.where(step < after[:, None], padded[np.minimum(REACH + last[:, None] + step, len(padded) - 1)], 0)
    behind = np.where(step < before[:, None], padded[np.maximum(REACH - 1 + first[:, None] - step, 0)], 0)
    return np.stack([behind, ahead], axis=1)


def with_margins(numbers: np.ndarray) -> np.ndarray:
    return np.pad(numbers, REACH)


class Items:
    """Benchmark items as word numbers, with the index of their blocks."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, recall: float, least_words: int):
        self.repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLED))
        self.word: dict[str, int] = {}
        self.ids, words, edits = [], [], []
        blocks: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for item_id, text in items:
            split = text.lower().split()
            if len(split) < least_words:
                continue
            numbers = np.array([self.word.setdefault(w, len(self.word) + 1) for w in split], dtype=np.uint64)
            allowed = edits_allowed(len(numbers), similarity)
            size = len(numbers) // (allowed + 1)
            names = self.names(numbers, size)
            for at in range(0, size * (allowed + 1), size):
                blocks.setdefault(size, {}).setdefault(int(names[at]), []).append((len(self.ids), at))
            self.ids.append(item_id)
            words.append(numbers)
            edits.append(allowed)
        self.blocks = blocks
        # A first, quick test of a block's name by some of its bits.
        self.maybe = {}
        for size, found in blocks.items():
            bits = np.zeros(1 << 20, dtype=bool)
            bits[np.array(list(found), dtype=np.uint64) >> np.uint64(44)] = True
            self.maybe[size] = bits
        self.edits, self.length = np.array(edits, dtype=np.int64), np.array([len(w) for w in words], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.padded = with_margins(np.concatenate([np.zeros(0, np.uint64), *words]))
        draws = np.random.default_rng(7)
        self.turns = draws.integers(0, 1 << 64, (2 * REACH, 2, self.repeats), dtype=np.uint64) | np.uint64(1)
        self.places = draws.random((SAMPLED, self.repeats))

    @staticmethod
    def names(numbers: np.ndarray, size: int) -> np.ndarray:
        """A 64-bit name for every run of ``size`` words."""
        name = np.zeros(max(0, len(numbers) - size + 1), dtype=np.uint64)
        for k in range(size):
            name = (name ^ numbers[k : k + len(name)]) * MULTIPLIER
            name ^= name >> np.uint64(29)
        return name * MULTIPLIER

    def alike(self, document: np.ndarray, item: np.ndarray, offset: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether the window around each shared block passes for the item.

        The block starts at word ``offset`` of the item and at word ``at`` of
        the document, which has margins.  Two walks at a time, the item's and
        the window's, read the word they stand on and move on or stay, as a
        random function of the step and the word says.
        """
        size = self.length[item] // (self.edits[item] + 1)
        before, after = np.minimum(offset, REACH), np.minimum(self.length[item] - offset - size, REACH)
        own = self.start[item] + offset
        words = np.stack([
            outwards(self.padded, own, own + size, before, after), outwards(document, at, at + size, before, after)
        ])
        stand = np.zeros((2, len(item), 2, self.repeats), dtype=np.int64)
        same = np.zeros((len(self.turns), len(item), 2, self.repeats), dtype=bool)
        for step, turn in enumerate(self.turns):
            read = np.take_along_axis(words, stand, axis=3)
            same[step] = read[0] == read[1]
            stand = np.minimum(stand + ((read * MULTIPLIER + np.uint64(1)) * turn >> np.uint64(63)).astype(np.int64), REACH)
        # A walk takes about two steps a word, so the places lie within the window's words on either side.
        place = (self.places * 2 * (before + after)[:, None, None]).astype(np.int64)
        ahead = place >= 2 * before[:, None, None]
        place = np.minimum(place - ahead * 2 * before[:, None, None], len(self.turns) - 1)
        rows = np.arange(len(item))[:, None, None]
        return same[place, rows, ahead.astype(np.int64), np.arange(self.repeats)].all(axis=1).any(axis=1)

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, edits, first word, words) of the best match of every item the text holds."""
        known = self.word.get
        numbers = np.fromiter((known(w, 0) for w in text.lower().split()), dtype=np.uint64)
        shared = []
        for size, blocks in self.blocks.items():
            names = self.names(numbers, size)
            for p in np.flatnonzero(self.maybe[size][names >> np.uint64(44)]).tolist():
                shared += [(item, offset, p) for item, offset in blocks.get(int(names[p]), ())]
        document, starts = with_margins(numbers), {}
        for k in range(0, len(shared), 1024):
            item, offset, at = np.array(shared[k : k + 1024]).T
            stay = self.alike(document, item, offset, at)
            for i, start in zip(item[stay].tolist(), (at - offset)[stay].tolist()):
                starts.setdefault(i, set()).add(start)
        found = []
        for item, near in starts.items():
            size, edits = int(self.length[item]), int(self.edits[item])
            words, near = self.padded[REACH + self.start[item] :][:size], np.array(sorted(near))
            best = None
            # Starts that edits may have shifted against each other are settled together.
            for part in np.split(near, np.flatnonzero(np.diff(near) > edits) + 1):
                low = max(0, int(part[0]) - edits)
                distance, end = edit_distance_inside(words, numbers[low : int(part[-1]) + size + edits])
                if distance <= edits and (best is None or distance < best[0]):
                    best = distance, max(0, low + end - size), min(size, low + end)
            if best:
                found.append((self.ids[item], *best))
        return found


def item_passes(benchmark: DataFrame, similarity: float, recall: float, least_words: int) -> Iterator[Broadcast]:
    """The items of the benchmark in broadcasts of bounded size."""
    part, size = [], 0
    for item in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        part.append(tuple(item))
        size += len(item["text"])
        if size >= CHARACTERS_PER_PASS:
            yield benchmark.sparkSession.sparkContext.broadcast(Items(part, similarity, recall, least_words))
            part, size = [], 0
    if part:
        yield benchmark.sparkSession.sparkContext.broadcast(Items(part, similarity, recall, least_words))


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.99,
    least_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, edits, first_word, n_words.

    A match needs at most a share 1 - ``similarity`` of the item's words as
    edits; case does not count.  Unchanged passages are always found, and
    changed ones with a chance of ``recall`` at least.  Items of fewer than
    ``least_words`` words, null ones included, say too little to call a match a
    leak and are left out.  The items are looked for in passes of bounded size,
    each over all documents.  A null or empty text holds no item, an empty
    table gives no rows, and repeated rows each give their own.
    """
    texts = id_and_text(docs, id_col, text_col)
    schema = "doc_id long, item_id long, edits int, first_word long, n_words int"

    def search(shared: Broadcast) -> DataFrame:
        def make():
            items = shared.value

            def work(ids: list, texts: list) -> Iterator[tuple]:
                for doc_id, text in zip(ids, texts):
                    for match in items.find(text):
                        yield doc_id, *match

            return work

        return map_rows(texts, schema, make)

    found = [search(shared) for shared in item_passes(benchmark, similarity, recall, least_words)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.99,
    least_words: int = 5,
    text_col: str = "text",
) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay and nothing is shuffled."""
    let_workers_import(docs.sparkSession)

    def clean(shared: Broadcast):
        @F.pandas_udf("boolean")
        def without_items(texts: pd.Series) -> pd.Series:
            return pd.Series([not shared.value.find(t) for t in texts], dtype=bool)

        return without_items(F.coalesce(F.col(text_col), F.lit("")))

    for shared in item_passes(benchmark, similarity, recall, least_words):
        docs = docs.filter(clean(shared))
    return docs
