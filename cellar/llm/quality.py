"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence is the look of the line itself and of
the lines next to it; the chain adds how likely good and bad lines follow each
other.  Forward-backward gives the chance of each line being good; weighted by
length, these make the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import id_and_text, let_workers_import, map_rows

#: Numbers that describe one line.
FEATURES = 7


def line_features(line: str) -> tuple[float, ...]:
    """Shares of symbols, capitals, words repeated at once and repeated words; word length and size."""
    words = line.split()
    n, chars = len(words) or 1, len(line) or 1
    capitals = sum(w.isupper() and len(w) > 1 for w in words)
    odd = sum(map(line.count, "|%$#&*!<>{}=_^~"))
    return (
        min(1.0, odd / n),
        capitals / n,
        min(1.0, 2 * sum(map(eq, words, words[1:])) / n),
        1 - len(set(words)) / n if words else 0.0,
        min(2.0, chars / n / 10),
        1 / n,
        float(not words),
    )


def text_lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, and the lines' lengths; an empty text is one line."""
    lines = text.split("\n")
    own = np.array([line_features(line) for line in lines])
    padded = np.vstack([own[:1], own, own[-1:]])
    return np.hstack([own, padded[:-2], padded[2:], np.ones((len(own), 1))]), np.array([len(x) + 1.0 for x in lines])


@dataclass
class Chain:
    """Marginals of many two-state chains at once; state 1 is good.

    ``good`` is the evidence for state 1 of each line, ``moves`` the weight of
    each pair of neighbouring states, ``lengths`` the lines of each chain.
    """

    good: np.ndarray
    moves: np.ndarray
    lengths: np.ndarray

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """The chance of state 1 for each line, and the expected number of each move."""
        evidence = np.stack([np.zeros_like(self.good), self.good], axis=1)
        order = np.argsort(-self.lengths, kind="stable")
        first = (np.cumsum(self.lengths) - self.lengths)[order]
        # Chains in order of length, so that those still running at a step come first.
        running = np.searchsorted(-self.lengths[order], -np.arange(self.lengths.max()), side="left")
        before, after = evidence.copy(), np.zeros_like(evidence)
        for t in range(1, len(running)):
            at = first[: running[t]] + t
            p = before[at - 1]
            before[at] += np.logaddexp(p[:, :1] + self.moves[0], p[:, 1:] + self.moves[1])
        for t in range(len(running) - 1, 0, -1):
            at = first[: running[t]] + t
            p = after[at] + evidence[at]
            after[at - 1] = np.logaddexp(p[:, :1] + self.moves[:, 0], p[:, 1:] + self.moves[:, 1])
        joint = before + after
        total = np.logaddexp(joint[:, 0], joint[:, 1])
        inner = np.delete(np.arange(len(joint)), np.cumsum(self.lengths) - 1)
        pairs = before[inner, :, None] + self.moves + (evidence + after)[inner + 1, None, :] - total[inner, None, None]
        return np.exp(joint[:, 1] - total), np.exp(pairs).sum(axis=0)


@dataclass
class LineModel:
    """A trained field: weights of a line's features, weights of moves, and the calibration of the score."""

    weights: np.ndarray
    moves: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def raw(self, lines: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        good, _ = Chain(lines @ self.weights, self.moves, lengths).run()
        first = np.cumsum(lengths) - lengths
        return np.add.reduceat(good * sizes, first) / np.add.reduceat(sizes, first)

    def score(self, texts: list[str]) -> np.ndarray:
        parts = [text_lines(t) for t in texts]
        lines, sizes = (np.concatenate(x) for x in zip(*parts))
        return self.calibrated(self.raw(lines, sizes, np.array([len(p[1]) for p in parts])))

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        p = np.clip(raw, 1e-6, 1 - 1e-6)
        return 1 / (1 + np.exp(-self.scale[0] * np.log(p / (1 - p)) - self.scale[1]))


def descend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam, upwards."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return x


def train(lines: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 250) -> LineModel:
    """Fit the field on documents whose lines all carry the document's label."""
    width = lines.shape[1]
    if len(set(labels.tolist())) < 2:
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    # Both classes weigh the same, and so does each document whatever its length.
    share = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    per_line, truth = np.repeat(share / lengths, lengths), np.repeat(labels, lengths)
    stay = np.bincount(labels, weights=(lengths - 1) * share / lengths, minlength=2)

    def gradient(x: np.ndarray) -> np.ndarray:
        good, moved = Chain(lines @ x[:width], x[width:].reshape(2, 2), lengths).run()
        moved = moved / max(moved.sum(), 1e-9) * stay.sum()
        return np.r_[lines.T @ ((truth - good) * per_line), (np.diag(stay) - moved).ravel()] - 1e-5 * x

    x = descend(gradient, np.zeros(width + 4), steps, 0.2)
    model = LineModel(x[:width], x[width:].reshape(2, 2))
    p = np.clip(model.raw(lines, sizes, lengths), 1e-6, 1 - 1e-6)
    logit = np.log(p / (1 - p))

    def fit(z: np.ndarray) -> np.ndarray:
        miss = labels - 1 / (1 + np.exp(-z[0] * logit - z[1]))
        return np.array([(miss * logit).mean(), miss.mean()]) - 1e-3 * z

    model.scale = tuple(descend(fit, np.array([1.0, 0.0]), 300, 0.05))
    return model


def held_out(doc_id) -> F.Column:
    """A fifth of the documents, by a checksum of the id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample: int = 3000, id_col: str = "doc_id", text_col: str = "text"
) -> LineModel:
    """Train on at most ``sample`` labelled documents outside the held-out fifth.

    The sample is fixed by a hash of the id.  Labels other than 0 and 1 are
    ignored.  Without documents of both labels every score is 0.5.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
        .groupBy(F.col(id_col).alias("doc_id")).agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def make():
        def work(quality: list, texts: list) -> Iterator[tuple]:
            for label, text in zip(quality, texts):
                lines, sizes = text_lines(text)
                yield label, lines.astype("<f4").tobytes(), sizes.tobytes()

        return work

    found = sorted(tuple(r) for r in map_rows(rows, "label int, lines binary, sizes binary", make).collect())
    if not found:
        return LineModel(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)))
    lines = [np.frombuffer(r[1], "<f4").reshape(-1, 3 * FEATURES + 1) for r in found]
    return train(
        np.concatenate(lines).astype(float),
        np.concatenate([np.frombuffer(r[2]) for r in found]),
        np.array([len(x) for x in lines]),
        np.array([r[0] for r in found]),
    )


def quality_scores(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``score`` rises with the chance of label 1.  A null text counts as empty;
    an empty text is one empty line and gets a score like any other.
    """
    model = train_quality_model(docs, labels, id_col=id_col, text_col=text_col)

    def make():
        return lambda ids, texts: zip(ids, model.score(texts).tolist()) if ids else ()

    scored = map_rows(id_and_text(docs, id_col, text_col), "doc_id long, score double", make)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with a score of at least ``threshold``; all columns stay and nothing is shuffled."""
    model = train_quality_model(docs, labels, id_col=id_col, text_col=text_col)
    let_workers_import(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()) if len(texts) else [], dtype=float)

    return docs.filter(score(F.coalesce(F.col(text_col), F.lit(""))) >= threshold)
