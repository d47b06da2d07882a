"""Phrases whose words stand together more often than their parts would suggest.

1. Words are counted, then candidates are found length by length: a phrase can only be
   frequent if the two phrases one word shorter inside it are. What is frequent is kept
   as a bitmap of fixed size; a collision there adds a candidate and never loses one.
2. The candidates are dealt over double-array tries of bounded size by their first two
   words. Each place in the texts where a candidate may begin goes, with the words that
   follow, to the one trie that can hold it, so the texts are read once however many
   tries there are. In a trie the states of many places advance together, one digit of
   a word's number after the other, and the accepting states are counted.
3. Each phrase is scored by its loosest cut in two, and phrases that mostly occur
   inside a longer one go.

Phrases never cross a punctuation mark or a line's end, and each language is counted
on its own: a word's hash includes the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradebook.llm.words import blocks, gram_hashes, mixed, utf8, word_bounds, word_hashes
from gradebook.sources.sinks import checkpointed

UNKNOWN_LANGUAGE = "und"
# Phrases in one trie; one task holds a trie and the places in the texts that it is asked about.
TRIE_PHRASES = 20_000
# Bits of the bitmap that tells which phrases of one length may be frequent (16 MB).
FILTER_BITS = 27
# A word's number is spelt with so many digits, so that no trie node has many children.
DIGITS = 3
# Trie nodes placed, or places in the texts looked up, at a time, which bounds the temporary arrays.
_TOGETHER = 100_000

# Letters in lower case; white space and the marks that end a piece of text as spaces.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_PLAIN[_ENDS] = 32


class Words:
    """The words of some texts: their hashes with the language, their pieces and their places."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, offsets = utf8(texts)
        self.data = _PLAIN[data]
        self.starts, self.ends, first = word_bounds(self.data, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(first))
        self.piece = np.concatenate(([0], np.cumsum(_ENDS[data])))[self.starts] + self.text
        names = languages.dictionary_encode()
        self.languages, self.language = names.dictionary, names.indices.to_numpy()[self.text]
        name_data, name_offsets = utf8(names.dictionary)
        salt = word_hashes(name_data, name_offsets[:-1], name_offsets[1:])
        # Zero is left free to mean "no word".
        self.hashes = np.maximum(mixed(word_hashes(self.data, self.starts, self.ends) ^ mixed(salt)[self.language]), 1)

    def spelt(self, at: np.ndarray) -> pa.Array:
        """The words numbered ``at`` as strings."""
        lengths = self.ends[at] - self.starts[at]
        edges = np.concatenate(([0], np.cumsum(lengths)))
        place = np.arange(edges[-1]) - np.repeat(edges[:-1] - self.starts[at], lengths)
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(edges), pa.py_buffer(self.data[place])]).cast(pa.string())


def _word_counts(rows: DataFrame) -> DataFrame:
    """``term`` (the hash), ``lang``, ``word`` and ``n`` of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                words = Words(texts, batch.column(0).slice(at, len(texts)))
                terms, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                columns = [pa.array(terms.view(np.int64)), words.languages.take(pa.array(words.language[first])), words.spelt(first), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["term", "lang", "word", "n"])

    return rows.mapInArrow(count, "term long, lang string, word string, n long").groupBy("term", "lang", "word").agg(F.sum("n").alias("n"))


def _frequent(phrases: DataFrame, size: int) -> Broadcast:
    """Bitmap of the hashes of phrases of ``size`` words."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = np.stack([c.to_numpy() for c in batch.columns]).view(np.uint64)
            bits = _bit(reduce(lambda h, t: mixed(h) + t, terms))
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 6), pa.array(np.int64(1) << (bits & 63))], ["cell", "bit"])

    cells = phrases.select(*_terms(size)).mapInArrow(place, "cell long, bit long").groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _terms(size: int) -> list[str]:
    return [f"term_{k}" for k in range(size)]


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes) >> np.uint64(64 - FILTER_BITS)).view(np.int64)


def _candidates(rows: DataFrame, bitmap: Broadcast, size: int, least: int) -> DataFrame:
    """Phrases of ``size`` words that occur often enough and whose parts may do so too."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = bitmap.value
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                words = Words(texts, batch.column(0).slice(at, len(texts)))
                terms, count = words.hashes, max(len(words.hashes) - size + 1, 0)
                bits = _bit(reduce(lambda h, k: mixed(h[: len(terms) - k]) + terms[k:], range(1, size - 1), terms))
                known = (frequent[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
                first = np.flatnonzero(known[:count] & known[1 : count + 1] & (words.piece[:count] == words.piece[size - 1 :])) if count else np.zeros(0, np.int64)
                _, place, n = np.unique(gram_hashes(terms, size)[first], return_index=True, return_counts=True)
                columns = [pa.array(terms[first[place] + k].view(np.int64)) for k in range(size)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], [*_terms(size), "n"])

    schema = ", ".join(f"{c} long" for c in [*_terms(size), "n"])
    return rows.mapInArrow(propose, schema).groupBy(*_terms(size)).agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("n")


class DoubleArray:
    """A trie of phrases in two arrays: ``base[state] + digit`` is the next state if ``check`` there says so."""

    def __init__(self, phrases: np.ndarray):
        """``phrases`` holds one phrase of word hashes per row, filled up with zeros."""
        self.phrases = phrases
        self.alphabet = np.unique(phrases[phrases != 0])
        self.radix = int(np.ceil((len(self.alphabet) + 1) ** (1 / DIGITS))) + 1
        node = np.zeros(len(phrases), dtype=np.int32)
        parents, digits, nodes = [], [], 1
        for column in phrases.T:
            there = np.flatnonzero(column)
            for digit in self._digits(np.searchsorted(self.alphabet, column[there]).astype(np.int32)):
                keys, child = np.unique(node[there].astype(np.int64) * self.radix + digit, return_inverse=True)
                parents.append((keys // self.radix).astype(np.int32))
                digits.append((keys % self.radix).astype(np.int32))
                node[there] = nodes + child
                nodes += len(keys)
        slots = self._place(np.concatenate(parents), np.concatenate(digits), nodes)
        self.accepts = np.full(len(self.base), -1, dtype=np.int32)
        self.accepts[slots[node]] = np.arange(len(phrases))

    def _digits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        return (codes // self.radix**k % self.radix for k in range(DIGITS))

    def _place(self, parent: np.ndarray, digit: np.ndarray, nodes: int) -> np.ndarray:
        """Choose every node's base so that no two children share a slot; returns the nodes' slots."""
        generator = np.random.default_rng(1)
        family = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1]))).astype(np.int32)
        sizes = np.diff(np.append(family, len(parent)))
        classes = np.frexp(sizes)[1]
        free = np.ones(2 * nodes + 2 * self.radix, dtype=bool)
        free[0] = False
        base, slots = np.zeros(nodes, dtype=np.int32), np.zeros(nodes, dtype=np.int32)
        # Large families first, those of like size together; all that fit at a random place stay there.
        for size in np.unique(classes)[::-1]:
            waiting = np.flatnonzero(classes == size).astype(np.int32)
            while len(waiting):
                left, waiting = waiting[:_TOGETHER], waiting[_TOGETHER:]
                start = generator.integers(1, len(free) - self.radix, len(left), dtype=np.int32)
                of = np.repeat(np.arange(len(left)), sizes[left])
                first = np.cumsum(sizes[left]) - sizes[left]
                members = np.arange(len(of)) - first[of] + family[left][of]
                want = start[of] + digit[members]
                unclaimed = np.zeros(len(of), dtype=bool)
                unclaimed[np.unique(want, return_index=True)[1]] = True
                fits = np.logical_and.reduceat(free[want] & unclaimed, first)
                done = fits[of]
                free[want[done]] = False
                base[parent[family[left[fits]]]] = start[fits]
                slots[members[done] + 1] = want[done]  # edges are numbered like their children
                if fits.sum() * 20 < len(left):
                    free = np.append(free, np.ones(len(free) // 8 + len(of), dtype=bool))
                waiting = np.append(waiting, left[~fits])
        self.base, self.check = np.zeros(len(free), dtype=np.int32), np.full(len(free), -1, dtype=np.int32)
        self.base[slots] = base
        self.check[slots[1:]] = slots[parent]
        return slots

    def accepted(self, hashes: np.ndarray, piece: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
        """The number of each phrase found, as often as it occurs.

        ``times`` tells how often a phrase that begins at each word counts, once if not given.
        """
        code = np.minimum(np.searchsorted(self.alphabet, hashes), len(self.alphabet) - 1)
        known = self.alphabet[code] == hashes
        digits = list(self._digits(code))
        first, found = np.flatnonzero(known if times is None else known & (times > 0)), []
        state = np.zeros(len(first), dtype=np.int32)
        for k in range(self.phrases.shape[1]):
            inside = np.flatnonzero(first + k < len(hashes))
            at = first[inside] + k
            keep = inside[known[at] & (piece[at] == piece[at - k])]
            first, state = first[keep], state[keep]
            for digit in digits:
                following = self.base[state] + digit[first + k]
                keep = self.check[following] == state
                first, state = first[keep], following[keep]
            found.append(self.accepts[state] if times is None else np.repeat(self.accepts[state], times[first]))
        found = np.concatenate(found)
        return found[found >= 0]


def _windows(rows: DataFrame, pairs: Broadcast, longest: int, tries: int) -> DataFrame:
    """Where phrases may begin: ``trie`` and ``windows``, the next ``longest`` words and how often they come.

    A window ends early, filled up with zeros, where two words follow each other too rarely.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = pairs.value
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                words = Words(texts, batch.column(0).slice(at, len(texts)))
                terms = words.hashes
                bits = _bit(mixed(terms[:-1]) + terms[1:])
                goes_on = np.zeros(len(terms) + longest, dtype=bool)
                goes_on[: len(bits)] = (frequent[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool) & (words.piece[:-1] == words.piece[1:])
                first = np.flatnonzero(goes_on)
                windows = np.zeros((len(first), longest + 1), dtype=np.uint64)
                windows[:, 0], going = terms[first], np.arange(len(first))
                for k in range(1, longest):
                    going = going[goes_on[first[going] + k - 1]]
                    windows[going, k] = terms[first[going] + k]
                _, place, n = np.unique(reduce(lambda h, t: mixed(h) + t, windows.T[:longest]), return_index=True, return_counts=True)
                windows = windows[place]
                windows[:, longest] = n
                trie = _trie(*windows.view(np.int64).T[:2], tries)
                order = np.argsort(trie, kind="stable")
                numbers, starts = np.unique(trie[order], return_index=True)
                edges = (np.append(starts, len(order)) * windows.itemsize * (longest + 1)).astype(np.int32)
                dealt = pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(edges), pa.py_buffer(windows[order])])
                yield pa.RecordBatch.from_arrays([pa.array(numbers), dealt], ["trie", "windows"])

    return rows.mapInArrow(deal, "trie long, windows binary")


def _trie(first: np.ndarray, second: np.ndarray, tries: int) -> np.ndarray:
    """The trie of phrases that begin with these two words."""
    return (mixed(first.view(np.uint64)) + second.view(np.uint64)).view(np.int64) % tries


def _counted(rows: DataFrame, candidates: list[DataFrame], longest: int) -> DataFrame:
    """``words`` (hashes) and ``n`` of every candidate phrase."""
    spark = rows.sparkSession
    padded = reduce(DataFrame.unionByName, [c.withColumns({t: F.lit(0).cast("long") for t in _terms(longest) if t not in c.columns}) for c in candidates])
    tries = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-padded.count() // TRIE_PHRASES))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie = _trie(batch.column(0).to_numpy(), batch.column(1).to_numpy(), tries)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trie)], [*_terms(longest), "trie"])

    def count(phrases: pa.Table, dealt: pa.Table) -> pa.Table:
        counts = np.zeros(len(phrases), dtype=np.int64)
        if len(phrases) and len(dealt):
            trie = DoubleArray(np.stack([phrases[t].to_numpy() for t in _terms(longest)], axis=1).view(np.uint64))
            windows = np.frombuffer(b"".join(dealt["windows"].to_pylist()), dtype=np.uint64).reshape(-1, longest + 1)
            for at in range(0, len(windows), _TOGETHER):
                some = windows[at : at + _TOGETHER]
                times = np.zeros((len(some), longest), dtype=np.int64)
                times[:, 0] = some[:, longest]
                found = trie.accepted(some[:, :longest].ravel(), np.repeat(np.arange(len(some)), longest), times.ravel())
                counts += np.bincount(found, minlength=len(counts))
        return phrases.select(_terms(longest)).append_column("n", pa.array(counts))

    terms = ", ".join(f"{c} long" for c in _terms(longest))
    pairs = _frequent(candidates[0], 2)
    numbered = padded.select(*_terms(longest)).mapInArrow(number, f"{terms}, trie long")
    asked = _windows(rows, pairs, longest, tries)
    found = checkpointed(numbered.groupBy("trie").cogroup(asked.groupBy("trie")).applyInArrow(count, f"{terms}, n long"))
    pairs.destroy()
    return found.select(F.filter(F.array(*_terms(longest)), lambda t: t != 0).alias("words"), "n")


def _scored(phrases: DataFrame, words: DataFrame, least_share: int) -> DataFrame:
    """Phrases with the counts and score of their loosest cut, without those that live inside longer ones."""
    parts = phrases.unionByName(words.select(F.array("term").alias("words"), "n"))
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).selectExpr(
        "words", "a", "cut", "slice(words, 1, cut) AS left", "slice(words, cut + 1, size(words) - cut) AS right"
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select(F.col("words").alias(side), F.col("n").alias(count)), side)
    wide = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    # The products may pass 64 bits; the whole-number quotient is at most a million.
    score = F.expr("(decimal_a * decimal_a * 1000000BD) div (decimal_l * decimal_r)")
    scored = cuts.withColumns({f"decimal_{c}": v for c, v in wide.items()}).withColumn("score", score)
    loosest = scored.groupBy("words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("words", "a", "best.l", "best.r", "best.score")
    inner = phrases.where("size(words) > 2").selectExpr(
        "n", "explode(flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))) AS words"
    ).groupBy("words").agg(F.max("n").alias("longer"))
    return loosest.join(inner, "words", "left").where(f"longer IS NULL OR 100 * longer < {least_share} * a").drop("longer")


def collocations(
    docs: DataFrame, text: str = "text", language: str = "lang", longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words in every language.

    A phrase must occur at least ``least`` times. Cut after any of its words, its count
    ``a``, that of the first part ``l`` and of the rest ``r`` give
    ``floor(1000000 * a * a / (l * r))``; the lowest such ``score`` counts. A phrase goes
    if a longer one that holds it has at least ``inside`` percent of its count. Returns
    ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Case of A-Z is ignored. Texts without a language count as
    language ``und``; null texts have no words; repeated rows count as often as they come.
    """
    rows = docs.select(F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    words = checkpointed(_word_counts(rows))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= least)

    candidates, shorter = [], frequent.withColumnRenamed("term", "term_0")
    for size in range(2, longest + 1):
        bitmap = _frequent(shorter, size - 1)
        shorter = checkpointed(_candidates(rows, bitmap, size, least))
        candidates.append(shorter)
        bitmap.destroy()
    scored = _scored(_counted(rows, candidates, longest), frequent, inside)

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    named = scored.withColumn("term", F.col("words")[0]).join(frequent.select("term", "lang"), "term").drop("term")
    first = checkpointed(named.withColumn("place", F.rank().over(best)).where(F.col("place") <= top))
    spelt = (
        first.select("words", F.posexplode("words").alias("at", "term")).join(frequent.select("term", "word"), "term")
        .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    )
    phrases = first.join(spelt, "words").withColumn("phrase", F.array_join("spelt.word", " "))
    ranked = phrases.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
