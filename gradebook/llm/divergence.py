"""Quality rules that compare a document's histograms with those of its language.

Prose in one language uses the same kinds of characters and the same common words
in nearly the same shares; tables, menus, shouting, spam and symbol noise do not. A
document's shares are compared with those of all text in its language by
Jensen-Shannon divergence, the square of the distance of that name. Even perfect
prose misses the shares by chance, the more the shorter it is, so the expected
chance part is taken off, and a histogram of too few items gives no verdict.

Counts that need no reference (symbols, repeated lines and words) are returned
beside the verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.words import blocks, gram_hashes, mixed, utf8, word_bounds, word_hashes
from gradebook.sources.sinks import checkpointed

# Words in a language's histogram; all others share one bin.
COMMON = 100
# A language with fewer words in all, or beyond the largest so many, has no reference.
REFERENCE_WORDS = 5_000
REFERENCE_LANGUAGES = 500
# Shortest histograms that give a verdict, and the divergence (0 to 1) from which it is bad.
LEAST_CHARACTERS, CHARACTER_LIMIT = 200, 0.025
LEAST_WORDS, WORD_LIMIT = 100, 0.06

_CONTINUED = 11
CLASSES = _CONTINUED


def _character_classes() -> np.ndarray:
    """Class of a character by its first UTF-8 byte; bytes after the first have class 11."""
    table = np.full(256, 7, dtype=np.int64)  # other ASCII marks
    table[:32], table[127] = 10, 10
    # Digits count as small letters, so that a phone number or a price does not make short prose look odd.
    groups = (b"abcdefghijklmnopqrstuvwxyz0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" \t", b"\r\n", b".,", b";:'\"()-", b"!?")
    for number, characters in enumerate(groups):
        table[list(characters)] = number
    table[0x80:0xC0] = _CONTINUED
    table[0xC0:0xE0], table[0xE0:] = 8, 9
    return table


_CLASS = _character_classes()
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
# For common words: letters in lower case, ASCII marks as spaces.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def _by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the bytes flagged lie in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def _character_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many characters of each class every text has."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    counts = np.bincount(text * (CLASSES + 1) + _CLASS[data], minlength=(len(offsets) - 1) * (CLASSES + 1))
    return counts.reshape(-1, CLASSES + 1)[:, :CLASSES]


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, in lower case and without ASCII marks."""
    plain = _PLAIN[data]
    starts, ends, first = word_bounds(plain, offsets)
    return word_hashes(plain, starts, ends).view(np.int64), np.repeat(np.arange(len(offsets) - 1), np.diff(first))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text that need no reference.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that are equal to an earlier
    line; ``n_repeat_words``, words in runs of three that the text has twice or more.
    """
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets)
    n_words = np.diff(first)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
    in_words = np.concatenate(([0], np.cumsum(points[ends] - points[starts])))
    text = np.repeat(np.arange(len(texts)), n_words)

    repeated = np.zeros(len(starts) + 2, dtype=bool)
    runs = gram_hashes(word_hashes(data, starts, ends), 3)
    whole = np.flatnonzero(text[: len(runs)] == text[2:]) if len(runs) else np.zeros(0, np.int64)
    _, same, times = np.unique(mixed(runs[whole] + text[whole].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = whole[times[same] > 1]
    for k in range(3):
        repeated[again + k] = True

    lines = np.zeros(len(texts), dtype=np.int64)
    for at, (i, j) in enumerate(zip(offsets[:-1], offsets[1:])):
        seen = [line for line in data[i:j].tobytes().split(b"\n") if line and not line.isspace()]
        lines[at] = len(seen) - len(set(seen))
    return {
        "n_words": n_words, "word_chars": np.diff(in_words[first]), "n_symbols": _by_text(_SYMBOL[data], offsets),
        "n_dup_lines": lines, "n_repeat_words": np.diff(np.concatenate(([0], np.cumsum(repeated[:-2], dtype=np.int64)))[first]),
    }


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence (base 2) of each row of counts from the shares, less its chance part."""
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    shares = counts / total
    middle = (shares + reference) / 2

    def relative(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    # Of n items drawn from the reference, a bin of share p adds at most 1 / 8n nats, and hardly more than p / 2.
    chance = np.minimum(1 / (8 * total), reference / 2).sum(axis=1) / np.log(2)
    return (relative(shares) + relative(np.broadcast_to(reference, shares.shape))) / 2 - chance


@dataclass
class Reference:
    """Shares of one language: character classes, and common words (sorted by hash) before all others."""

    classes: np.ndarray
    words: np.ndarray
    shares: np.ndarray

    def verdict(self, classes: np.ndarray, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both divergences of each text; zero where a histogram has too few items."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        bins = np.where(self.words[at] == hashes, at, len(self.words))
        width = len(self.words) + 1
        counts = np.bincount(text * width + bins, minlength=len(classes) * width).reshape(-1, width)
        return (
            np.where(classes.sum(axis=1) >= LEAST_CHARACTERS, divergence(classes, self.classes), 0.0),
            np.where(counts.sum(axis=1) >= LEAST_WORDS, divergence(counts, self.shares), 0.0),
        )


def _usual_classes(known: DataFrame) -> DataFrame:
    """For each ``lang``, the median share of every character class over its texts.

    Medians, since a source of junk may hold a third of a language's text.
    """
    names = [f"class_{k}" for k in range(CLASSES)]

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                classes = _character_counts(*utf8(texts))
                total = classes.sum(axis=1)
                long = np.flatnonzero(total >= LEAST_CHARACTERS)
                part = classes[long] / total[long, None]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at + long)), *map(pa.array, part.T)], ["lang", *names])

    rows = known.mapInArrow(shares, "lang string, " + ", ".join(f"{c} double" for c in names))
    return rows.groupBy("lang").agg(F.array(*(F.percentile_approx(c, 0.5, 1_000) for c in names)).alias("classes"))


def _word_counts(known: DataFrame) -> DataFrame:
    """``lang``, the hash ``code`` of each of its words and how often it occurs, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                hashes, of = _plain_words(*utf8(texts))
                names = batch.column(0).slice(at, len(texts)).dictionary_encode()
                lang = names.indices.to_numpy()[of]
                for number, name in enumerate(names.dictionary):
                    words, times = np.unique(hashes[lang == number], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.repeat(name, len(words)), pa.array(words), pa.array(times)], ["lang", "code", "n"])

    return known.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, Reference]:
    """References from all texts that have a language.

    Word counts are exact sums over all documents. At most ``REFERENCE_LANGUAGES``
    languages, each with ``COMMON`` words, reach the driver.
    """
    known = docs.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = checkpointed(_word_counts(known))
    largest = (
        counts.groupBy("lang").agg(F.sum("n").alias("total")).where(F.col("total") >= REFERENCE_WORDS)
        .orderBy(F.desc("total"), "lang").limit(REFERENCE_LANGUAGES)
    )
    # Every task keeps its own most frequent words before the rows of a language meet.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    common = counts.withColumn("place", place).where(f"place <= {COMMON}").groupBy("lang").agg(F.collect_list(F.struct("code", "n")).alias("words"))
    found = {}
    for row in common.join(F.broadcast(largest), "lang").join(_usual_classes(known), "lang").collect():
        words = np.array(sorted(map(tuple, row["words"])), dtype=np.int64)
        classes, rest = np.array(row["classes"]), row["total"] - words[:, 1].sum()
        found[row["lang"]] = Reference(classes / classes.sum(), words[:, 0], np.append(words[:, 1], rest) / row["total"])
    return found


def _divergences(texts: pa.Array, languages: list[str | None], references: dict[str, Reference]) -> np.ndarray:
    """Character and word divergence per text: from its own language, or the nearest if none is given."""
    data, offsets = utf8(texts)
    classes, (hashes, of) = _character_counts(data, offsets), _plain_words(data, offsets)
    found = np.zeros((2, len(texts)))
    wanted = np.array([x if x is None or x in references else "" for x in languages], dtype=object)
    for name in {x for x in wanted if x}:
        rows = np.flatnonzero(wanted == name)
        mine = np.isin(of, rows)
        found[:, rows] = references[name].verdict(classes[rows], hashes[mine], np.searchsorted(rows, of[mine]))
    rows = np.flatnonzero([x is None for x in wanted])
    if len(rows) and references:
        mine = np.isin(of, rows)
        each = np.array([r.verdict(classes[rows], hashes[mine], np.searchsorted(rows, of[mine])) for r in references.values()])
        nearest = np.argmin(each.sum(axis=1), axis=0)
        found[:, rows] = each[nearest, :, np.arange(len(rows))].T
    return found


def judged(
    docs: DataFrame, references: dict[str, Reference], key: str = "doc_id", text: str = "text", language: str = "lang"
) -> DataFrame:
    """Every document with its counts, its two divergences and whether they are ``typical`` of its language.

    Returns ``key``, the columns of :func:`text_counts` (long), ``character_divergence``
    and ``word_divergence`` (0 for too short texts) and ``typical``. A document without
    a language is held against the nearest one. One whose language has no reference has
    divergences of 0 and counts as typical, as do null and empty texts. Null keys and
    repeated rows are kept; other columns are ignored.
    """
    counted = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    names = [key, *counted, "character_divergence", "word_divergence", "typical"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                counts = text_counts(texts)
                characters, words = _divergences(texts, batch.column(2).slice(at, len(texts)).to_pylist(), references)
                typical = (characters < CHARACTER_LIMIT) & (words < WORD_LIMIT)
                columns = [batch.column(0).slice(at, len(texts)), *(pa.array(counts[c], pa.int64()) for c in counted)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(characters), pa.array(words), pa.array(typical)], names)

    fields = [T.StructField(key, docs.schema[key].dataType), *(T.StructField(c, T.LongType()) for c in counted)]
    fields += [T.StructField(c, T.DoubleType()) for c in names[-3:-1]] + [T.StructField("typical", T.BooleanType())]
    return docs.select(key, text, F.col(language).cast("string")).mapInArrow(judge, T.StructType(fields))
