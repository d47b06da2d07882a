"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What it looks like (capitals, symbols, repeated words and
so on), what its neighbours look like and how labels follow each other decide
together. The probability that each line is good comes from the forward-backward
recursion; their mean, weighted by the lines' lengths, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.llm.samples import sampled
from gradebook.llm.words import blocks, utf8, word_bounds, word_hashes

# Labelled documents of each label that the model is fitted on, at most, and their longest text.
SAMPLE = 1_500
SAMPLE_CHARS = 50_000
_KINDS = 8
_KIND = np.full(256, 7, dtype=np.int64)  # other symbols
_KIND[0x80:] = _KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 3
_KIND[[ord(c) for c in ".,;:'\"-()?"]] = 4
_KIND[ord("!")] = 5
_KIND[ord("|")] = 6


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line that is not blank, its text's number, and its bytes."""
    data, offsets = utf8(texts)
    cuts = np.unique(np.concatenate((offsets, np.flatnonzero(data == 0x0A) + 1)))
    sizes = np.diff(cuts)
    if not len(sizes):
        return np.zeros((0, 3 * 11)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    line = np.repeat(np.arange(len(sizes)), sizes)
    codes = _KIND[data]
    codes[data == 0x0A] = 3
    kinds = np.bincount(line * _KINDS + codes, minlength=len(sizes) * _KINDS).reshape(-1, _KINDS).astype(float)
    starts, ends, _ = word_bounds(data, offsets)
    hashes, of = word_hashes(data, starts, ends), line[starts]
    same = np.zeros(len(starts))
    same[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    words = np.bincount(of, minlength=len(sizes)).astype(float)
    again = np.bincount(of, weights=same, minlength=len(sizes))
    whole = np.zeros(len(sizes), dtype=np.uint64)  # equal for equal lines, to notice repeated ones
    np.add.at(whole, of, hashes)
    text = np.searchsorted(offsets, cuts[:-1], side="right") - 1
    full = words > 0
    kinds, words, again, whole, text, sizes = (x[full] for x in (kinds, words, again, whole, text, sizes))
    letters = np.maximum(kinds[:, 0] + kinds[:, 1], 1)
    repeats = np.zeros(len(words))
    repeats[1:] = (whole[1:] == whole[:-1]) & (text[1:] == text[:-1])
    own = np.stack((
        np.ones(len(words)), np.log1p(sizes) / 5, np.minimum(letters / words, 30) / 10, kinds[:, 1] / letters,
        *(kinds[:, k] / sizes for k in (2, 4)), *(np.minimum(kinds[:, k] / words, 2) for k in (5, 6, 7)), again / words, repeats,
    ), axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    follows = text[1:] == text[:-1]
    before[1:][follows] = own[:-1][follows]
    after[:-1][follows] = own[1:][follows]
    return np.concatenate((own, before, after), axis=1), text, sizes


def _chains(text: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the first, second, ... lines of all texts that have so many."""
    starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1]))) if len(text) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(text)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    counts = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
    return [starts[:n] + k for k, n in enumerate(counts)]


def _passed(log_odds: np.ndarray, stay: tuple[float, float]) -> np.ndarray:
    """Log odds of a neighbouring label, given those of this one; ``stay`` is for bad and good."""
    return np.logaddexp(0, log_odds + stay[1]) - np.logaddexp(stay[0], log_odds)


def marginals(local: np.ndarray, text: np.ndarray, stay: tuple[float, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of each line being good, and what forward and backward messages add up to before it."""
    chains = _chains(text)
    ahead, behind = np.zeros(len(local)), np.zeros(len(local))
    for last, now in zip(chains, chains[1:]):
        ahead[now] = _passed(ahead[last[: len(now)]] + local[last[: len(now)]], stay)
    for now, after in zip(chains[-2::-1], chains[:0:-1]):
        behind[now[: len(after)]] = _passed(behind[after] + local[after], stay)
    return ahead + local + behind, ahead, behind


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _ascend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float = 0.1) -> np.ndarray:
    """Maximise by Adam steps with a falling rate."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return x


class LineModel:
    """A fitted random field with the step from mean marginals to a document's score."""

    def __init__(self, features: np.ndarray, text: np.ndarray, sizes: np.ndarray, labels: np.ndarray):
        """``labels`` has one label (0 or 1) for each text number."""
        self.weights, self.stay, self.scale = np.zeros(features.shape[1]), (0.0, 0.0), (1.0, 0.0)
        weight = sizes / np.bincount(text, weights=sizes)[text]
        weight /= weight.sum()
        good = labels[text].astype(float)
        for _ in range(2):
            self.weights = _ascend(
                lambda w: features.T @ (weight * (good - _sigmoid(features @ w))) - 1e-5 * w, self.weights, 400
            )
            # Documents are labelled as wholes: what looks good in a bad one is taken for good.
            good = np.where(labels[text] == 1, 1.0, (features @ self.weights > 1).astype(float))
        follows = np.flatnonzero(text[1:] == text[:-1])

        def gradient(x: np.ndarray) -> np.ndarray:
            local, stay = features @ x[2:], (x[0], x[1])
            odds, ahead, behind = marginals(local, text, stay)
            a, b = (ahead + local)[follows], (behind + local)[follows + 1]
            total = np.logaddexp(np.logaddexp(x[0], a), np.logaddexp(b, a + b + x[1]))
            pairs = np.stack((np.exp(x[0] - total), np.exp(a + b + x[1] - total)))
            seen = np.stack(((1 - good[follows]) * (1 - good[follows + 1]), good[follows] * good[follows + 1]))
            on_pairs = (seen - pairs).sum(axis=1) / len(good)
            return np.concatenate((on_pairs, features.T @ ((good - _sigmoid(odds)) / len(good)))) - 1e-4 * x

        fitted = _ascend(gradient, np.concatenate((self.stay, self.weights)), 150, 0.05)
        self.stay, self.weights = (float(fitted[0]), float(fitted[1])), fitted[2:]
        quality = self._quality(features, text, sizes, len(labels))
        has = ~np.isnan(quality)
        x, y = quality[has] - 0.5, labels[has]
        balance = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))

        def slope(s: np.ndarray) -> np.ndarray:
            off = balance * (y - _sigmoid(s[0] * x + s[1]))
            return np.array([off @ x, off.sum()]) - 1e-4 * s

        self.scale = tuple(_ascend(slope, np.array([5.0, 0.0]), 400))

    def _quality(self, features: np.ndarray, text: np.ndarray, sizes: np.ndarray, texts: int) -> np.ndarray:
        good = _sigmoid(marginals(features @ self.weights, text, self.stay)[0])
        total = np.bincount(text, weights=sizes, minlength=texts)
        with np.errstate(invalid="ignore"):
            return np.bincount(text, weights=sizes * good, minlength=texts) / total

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Quality of whole texts, 0 to 1; 0 for texts without a word."""
        quality = self._quality(*line_features(texts), len(texts))
        return np.where(np.isnan(quality), 0.0, _sigmoid(self.scale[0] * (quality - 0.5) + self.scale[1]))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> LineModel:
    """Fit on a bounded sample of labelled documents, as many good as bad ones at most.

    ``labels`` has ``key`` and ``label`` (0 or 1); other labels and null keys are left
    out. Without both labels every text scores alike.
    """
    parts = [
        sampled(docs.select(key, text).where(F.length(text) <= SAMPLE_CHARS), labels.where(F.col(label) == value).select(key, label), key, SAMPLE)
        .select(text, label).toArrow()
        for value in (0, 1)
    ]
    rows = pa.concat_tables(parts)
    if not len(rows):
        return LineModel(np.zeros((1, 33)), np.zeros(1, np.int64), np.ones(1), np.ones(1))
    return LineModel(*line_features(rows[text]), rows[label].to_numpy())


def score_column(model: LineModel, text: str) -> Column:
    """Column of quality scores; null and empty texts score 0."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        parts = [model.scores(part) for _, part in blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return scores(F.col(text))
