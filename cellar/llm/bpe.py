"""Byte-level BPE encoding and decoding with a public tokenizer file.

A word's tokens are first guessed by longest match.  A guess is right if and
only if no merge would join bytes across the border of any two neighbouring
tokens; NumPy tests all borders of all new words at once.  Only words that fail
go through the exact merges, lowest rank first.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cellar.llm.common import id_and_text, let_workers_import, map_rows

#: How this family of tokenizers splits a text into words (GPT-2's pattern).
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A word always starts at such a space, and at every other space unless white space surrounds it.
BORDER = regex.compile(r"(?<=\S) (?=\S)")
INSIDE = regex.compile(r"\s (?:\s|$)")

NEVER = np.iinfo(np.int64).max
#: Words kept with their tokens, and text worked on at once; both only bound memory.
CACHE_WORDS = 400_000
BLOCK_CHARS = 2_000_000
#: Stands between words while they are matched together; no token holds it.
BETWEEN = chr(256)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """The encoder and decoder of one tokenizer file's content."""

    def __init__(self, content: str):
        data = json.loads(content)
        model, letters = data["model"], byte_letters()
        split = data["pre_tokenizer"] or {}
        if data["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or model["type"] != "BPE":
            raise ValueError("not a plain byte-level BPE file")
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        vocab = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in self.special}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in [*vocab.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes_of[i] = token
        self.of_byte = np.array([vocab[bytes([b])] for b in range(256)])
        merges: dict[tuple[int, int], int] = {}
        left, right, rank = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        for r, pair in enumerate(model["merges"]):
            a, b = (vocab[bytes(map(letters.__getitem__, t))] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            made = vocab[self.bytes_of[a] + self.bytes_of[b]]
            if left[made] >= 0:
                raise ValueError("two merges make the same token")
            merges[a, b] = made
            left[made], right[made], rank[made] = a, b, r
        self.size = size
        keys = np.array([a * size + b for a, b in merges], dtype=np.int64)
        self.made = np.array(list(merges.values()))
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.arange(len(keys))[order]
        # The outermost pieces of each token from its last (or first) byte up to itself,
        # and the rank of the merge that takes each piece into the next.
        self.ends, self.ends_until = self._edge(right, rank)
        self.starts, self.starts_until = self._edge(left, rank)
        # A token that merging its own bytes never gives must not be guessed.
        made = np.flatnonzero(left >= 0)
        sound = np.ones(size, dtype=bool)
        sound[made] = self._meet(left[made], right[made]) == rank[made]
        for i in made[np.argsort(rank[made])]:
            sound[i] &= sound[left[i]] and sound[right[i]]
        self.longest = ahocorasick.Automaton()
        for token, i in vocab.items():
            if sound[i]:
                self.longest.add_word(token.decode("latin-1"), i)
        self.longest.make_automaton()
        self.cache: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    @staticmethod
    def _edge(part: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chains = []
        for i in range(len(part)):
            chain = [i]
            while part[chain[-1]] >= 0:
                chain.append(part[chain[-1]])
            chains.append(chain[::-1])
        depth = max(map(len, chains))
        pieces, until = np.full((len(part), depth), -1), np.full((len(part), depth), NEVER)
        for i, chain in enumerate(chains):
            pieces[i, : len(chain)] = chain
            until[i, : len(chain) - 1] = rank[chain[1:]]
        return pieces, until

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def _meet(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the first merge across the border of each pair of tokens, or NEVER.

        Both sides grow as merging would grow them.  At each moment the two
        pieces at the border join if their merge comes before either of them
        is taken into a larger piece of its own token; of equal ranks, the
        leftmost goes first.
        """
        found = np.full(len(a), NEVER)
        i, j, open_ = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        while len(open_):
            ta, tb, ia, jb = a[open_], b[open_], i[open_], j[open_]
            end_a, end_b = self.ends_until[ta, ia], self.starts_until[tb, jb]
            r = self._merge_rank(self.ends[ta, ia], self.starts[tb, jb])
            joins = (r < end_a) & (r <= end_b) & (r < NEVER)
            found[open_[joins]] = r[joins]
            more = ~joins & ((end_a < NEVER) | (end_b < NEVER))
            step_a = end_a <= end_b
            i[open_[more & step_a]] += 1
            j[open_[more & ~step_a]] += 1
            open_ = open_[more]
        return found

    def merge_exactly(self, words: list[bytes]) -> list[np.ndarray]:
        """The tokens by the definition, for many words side by side.

        In each round every word joins its pair of lowest rank, leftmost first,
        until no word has a pair left to join.
        """
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ids, owner = self.of_byte[data], np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_ids, done_owner = [], []
        while len(ids):
            rank = np.full(len(ids), NEVER)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inner] = self._merge_rank(ids[inner], ids[inner + 1])
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[first, len(ids)])
            lowest = np.repeat(np.minimum.reduceat(rank, first), lengths)
            over = lowest == NEVER
            done_ids.append(ids[over])
            done_owner.append(owner[over])
            join = (rank == lowest) & ~over
            # In a run such as "aaaa", pairs overlap: take every other one from the left.
            at = np.arange(1, len(ids) + 1)
            join &= (at - np.maximum.accumulate(np.where(join, 0, at))) % 2 == 1
            ids = np.where(join, self.made[np.where(join, rank, 0)], ids)
            keep = ~over & ~np.r_[False, join[:-1]]
            ids, owner = ids[keep], owner[keep]
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return np.split(ids[order], np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word: longest matches where every border holds, exact merges elsewhere."""
        ends, ids = np.array(
            list(self.longest.iter_long(BETWEEN.join(w.decode("latin-1") for w in words))), dtype=np.int64
        ).T
        owner = np.searchsorted(np.cumsum([len(w) + 1 for w in words]), ends, side="right")
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(ids[inner] * self.size + ids[inner + 1], return_inverse=True)
        wrong = self._meet(pairs // self.size, pairs % self.size) < NEVER
        failed = np.unique(owner[inner[wrong[which]]])
        cuts = 4 * np.r_[0, np.cumsum(np.bincount(owner, minlength=len(words)))]
        flat = ids.astype("<u4").tobytes()
        found = [flat[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        if len(failed):
            for k, tokens in zip(failed.tolist(), self.merge_exactly([words[k] for k in failed])):
                found[k] = tokens.astype("<u4").tobytes()
        return found

    def learn(self, pieces: set[str]) -> None:
        """Put the ids of new pieces, each with a space before it, into the cache."""
        new = [p for p in pieces if p not in self.cache]
        if len(self.cache) + len(new) > CACHE_WORDS:
            self.cache.clear()
            new = list(pieces)
        split = [WORDS.findall(" " + p) for p in new]
        words = list({w for piece in split for w in piece})
        if words:
            ids = dict(zip(words, self.encode_words([w.encode() for w in words])))
            self.cache.update((p, b"".join([ids[w] for w in piece])) for p, piece in zip(new, split))

    def blocks(self, text: str) -> Iterator[str | int]:
        """The text in blocks of bounded size that begin where a word does, and the special tokens' ids."""
        for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if k % 2:
                yield self.special[part]
                continue
            at = 0
            while len(part) - at > BLOCK_CHARS and (border := BORDER.search(part, at + BLOCK_CHARS)):
                yield part[at : border.start()]
                at = border.start()
            if at < len(part):
                yield part[at:]

    def encode_block(self, block: str | int) -> bytes:
        """The ids as little-endian 32-bit integers."""
        if isinstance(block, int):
            return block.to_bytes(4, "little")
        words, pieces = self.split(block)
        self.learn_words(words)
        head = b"".join(map(self.plain.__getitem__, words))
        try:
            return head + b"".join(map(self.cache.__getitem__, pieces))
        except KeyError:
            self.learn(set(pieces))
            return head + b"".join(map(self.cache.__getitem__, pieces))

    @staticmethod
    def split(block: str) -> tuple[list[str], list[str]]:
        """Words up to the first space that surely begins one, then the pieces after each such space."""
        first, *pieces = [block] if INSIDE.search(block) else block.split(" ")
        return WORDS.findall(first), pieces

    def learn_words(self, words: Iterable[str]) -> None:
        new = [w for w in set(words) if w not in self.plain]
        if new:
            if len(self.plain) + len(new) > CACHE_WORDS:
                self.plain.clear()
                new = list(set(words))
            self.plain.update(zip(new, self.encode_words([w.encode() for w in new])))

    def encode_many(self, texts: list[str]) -> Iterator[Iterator[bytes]]:
        """The ids of each text in pieces; new words of neighbouring texts are learnt together."""
        at = 0
        while at < len(texts):
            end, chars = at + 1, len(texts[at])
            while end < len(texts) and (chars := chars + len(texts[end])) <= BLOCK_CHARS:
                end += 1
            if end > at + 1:
                split = [self.split(t) for t in texts[at:end]]
                self.learn_words(w for words, _ in split for w in words)
                self.learn({p for _, pieces in split for p in pieces})
            for text in texts[at:end]:
                yield map(self.encode_block, self.blocks(text))
            at = end

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.encode_block, self.blocks(text))), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def tokenizer(content: str) -> ByteBpe:
    """One tokenizer per Python worker, kept between tasks."""
    return ByteBpe(content)


def tokenizer_content(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, ids array<int>.

    A null or empty text has no ids.  Every text is decoded again, and the job
    fails should one differ.
    """
    content = tokenizer_content(path)
    let_workers_import(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(content)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [np.frombuffer(b"".join(pieces), dtype="<i4") for pieces in bpe.encode_many(texts)]
            for ids, text in zip(found, texts):
                if bpe.decode(ids) != text.encode():
                    raise ValueError("a text does not decode back")
            sizes = np.array([len(ids) for ids in found], dtype=np.int64)
            ends = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
            ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*found, np.zeros(0, "<i4")])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), ids], names=["doc_id", "n_tokens", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")


def token_digests(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode, then decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are of the ids as little-endian 32-bit integers and of the
    decoded text in UTF-8.  One row per input row; a null text counts as empty.
    """
    content = tokenizer_content(path)

    def make():
        bpe = tokenizer(content)

        def digests(ids: list, texts: list) -> Iterator[tuple]:
            for doc_id, pieces in zip(ids, bpe.encode_many(texts)):
                n, tokens, decoded = 0, hashlib.sha256(), hashlib.sha256()
                for piece in pieces:
                    n += len(piece) // 4
                    tokens.update(piece)
                    # A word's tokens hold whole characters, so pieces decode on their own.
                    decoded.update(bpe.decode(np.frombuffer(piece, dtype="<u4")))
                yield doc_id, n, tokens.hexdigest(), decoded.hexdigest()

        return digests

    return map_rows(
        id_and_text(docs, id_col, text_col),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
        make,
    )
