"""Token counts of a byte-level BPE tokenizer, without token ids.

Most words of a text are a single token.  Which strings of the vocabulary are
is proved before any text is read: each goes through the merges once, and those
that come out whole count as one wherever they stand as a word.  Only the other
words are merged while texts are counted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cellar.llm.bpe import BORDER, INSIDE, WORDS, byte_letters, tokenizer_content
from cellar.llm.common import id_and_text, let_workers_import

#: Strings kept with their counts, the longest one kept, and text split at once; all only bound memory.
KEPT = 500_000
KEPT_LENGTH = 100
BLOCK_CHARS = 1_000_000
#: Bytes from which on a heap finds the next merge sooner than a look at all pairs.
LONG_WORD = 200
NEVER = 1 << 60


class Merges:
    """The merges of a tokenizer file, over the letters that stand for bytes there."""

    def __init__(self, model: dict):
        pairs = (tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"])
        self.rank = {pair: rank for rank, pair in enumerate(pairs)}
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def count(self, word: str) -> int:
        """How many tokens a word becomes: of all neighbours the pair of lowest rank joins, leftmost first."""
        parts = list(word.encode().decode("latin-1").translate(self.letters))
        return self._count_long(parts) if len(parts) > LONG_WORD else self._count_short(parts)

    def _count_short(self, parts: list[str]) -> int:
        rank_of = self.rank.get
        ranks = [rank_of(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            k = ranks.index(lowest)
            joined = parts[k] = parts[k] + parts[k + 1]
            del parts[k + 1], ranks[k]
            if k:
                ranks[k - 1] = rank_of((parts[k - 1], joined), NEVER)
            if k < len(ranks):
                ranks[k] = rank_of((joined, parts[k + 1]), NEVER)
        return len(parts)

    def _count_long(self, parts: list[str | None]) -> int:
        """The same with the pairs in a heap, so that a run of a million letters takes seconds."""
        size, rank = len(parts), self.rank
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(rank[pair], k, *pair) for k, pair in enumerate(zip(parts, parts[1:])) if pair in rank]
        heapify(waiting)
        tokens = size
        while waiting:
            _, k, left, right = heappop(waiting)
            follower = after[k]
            if parts[k] != left or follower >= size or parts[follower] != right:
                continue  # one of the two has joined another neighbour since
            parts[k], parts[follower], tokens = left + right, None, tokens - 1
            after[k] = after[follower]
            if after[k] < size:
                before[after[k]] = k
                if (pair := (parts[k], parts[after[k]])) in rank:
                    heappush(waiting, (rank[pair], k, *pair))
            if before[k] >= 0 and (pair := (parts[before[k]], parts[k])) in rank:
                heappush(waiting, (rank[pair], before[k], *pair))
        return tokens


class TokenCounter:
    """Counts the tokens of texts; built once on the driver and sent to the tasks."""

    def __init__(self, content: str):
        self.digest = sha256(content.encode()).digest()
        data = json.loads(content)
        model, split = data["model"], data["pre_tokenizer"] or {}
        plain = model["type"] == "BPE" and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
        if data["normalizer"] or model.get("ignore_merges") or not plain:
            raise ValueError("not a plain byte-level BPE file")
        self.special = [token["content"] for token in data["added_tokens"]]
        self.merges = Merges(model)
        self.whole = self.single_tokens(model["vocab"])

    def __eq__(self, other: object) -> bool:
        return isinstance(other, TokenCounter) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    def single_tokens(self, vocabulary: dict[str, int]) -> list[str]:
        """The vocabulary strings that can be a word of a text and, merged as one, stay one token."""
        byte, found = byte_letters(), []
        for token in vocabulary:
            if token in self.special:
                continue
            try:
                word = bytes(map(byte.__getitem__, token)).decode()
            except UnicodeDecodeError:
                continue  # part of a character; no word of a text is
            if WORDS.findall(word) == [word] and self.merges.count(word) == 1:
                found.append(word)
        return found


class Costs(dict):
    """Tokens of strings: one for those proved beforehand, worked out at first sight for others."""

    def __init__(self, proved: list[str], work_out: Callable[[str], int]):
        super().__init__(dict.fromkeys(proved, 1))
        self.proved, self.work_out = proved, work_out

    def __missing__(self, text: str) -> int:
        tokens = self.work_out(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= KEPT + len(self.proved):
                self.clear()
                self.update(dict.fromkeys(self.proved, 1))
            self[text] = tokens
        return tokens


def blocks(text: str) -> Iterator[str]:
    """The text in blocks of bounded size; each begins at a lone space, where a word begins too."""
    at = 0
    while len(text) - at > BLOCK_CHARS and (border := BORDER.search(text, at + BLOCK_CHARS)):
        yield text[at : border.start()]
        at = border.start()
    yield text[at:]


@lru_cache(maxsize=2)
def text_counter(counter: TokenCounter) -> Callable[[str], int]:
    """A function from a text to its number of tokens; a Python worker keeps it, and the words it has met, between tasks."""
    word = Costs(counter.whole, counter.merges.count).__getitem__

    def words(text: str) -> int:
        return sum(map(word, WORDS.findall(text)))

    # Most words follow a space, so texts are cut there first; a piece can hold several words, such as "end."
    piece = Costs([w[1:] for w in counter.whole if w[0] == " "], lambda text: words(" " + text)).__getitem__
    special = regex.compile("|".join(map(regex.escape, sorted(counter.special, key=len, reverse=True)))) if counter.special else None

    def count_block(block: str) -> int:
        if INSIDE.search(block):
            return words(block)
        first, *pieces = block.split(" ")
        return words(first) + sum(map(piece, pieces))

    def count(text: str) -> int:
        # Special strings are one token each, and words do not cross them.
        parts = special.split(text) if special else [text]
        return len(parts) - 1 + sum(count_block(block) for part in parts for block in blocks(part))

    return count


def count_tokens(
    docs: DataFrame, path: str | None = None, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every text: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``path`` names a byte-level BPE file (see ``tokenizer_content``); special
    strings inside texts count as their one token.  A null text counts as
    empty, with no bytes and no tokens.  One row for each input row, repeated
    ones too, and none for an empty table.  One pass over the texts, nothing is
    shuffled.
    """
    let_workers_import(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_content(path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = text_counter(shared.value)
        for batch in batches:
            texts = batch.column(1)
            tokens = pa.array([count(text.as_py()) for text in texts], pa.int64())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, tokens, pc.greater(tokens, limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
