"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized where they lie; only their lengths decide how they are
packed. A count of pieces per length has at most ``capacity`` rows however many
documents there are, so the plan is made from it in one place: first the
Martello-Toth reduction fixes sets that no other choice can beat, then best fit,
longest first, places the rest. The plan says how many sequences hold which
lengths. Pieces are numbered within their length on the cluster and look up their
place by that number.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradebook.llm.memo import Memo
from gradebook.llm.words import blocks
from gradebook.sources.sinks import checkpointed

SEPARATOR_ID = 0
# Pieces of one length are numbered in so many independent parts.
PARTS = 64
MEMO_WORDS = 500_000
# A byte-level vocabulary writes bytes that are not printable as characters from here on.
_SHIFTED = 0x100
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _SpaceRun(Exception):
    """A space that does not stand between two other characters."""


class ByteTokenizer:
    """Ids of a byte-level BPE tokenizer file, with a bounded memo of words.

    Where a text holds one of the file's added tokens, that is a single id, and the
    text before and after it is encoded on its own.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, added = content["model"]["vocab"], content.get("added_tokens") or []
        if any(token.get(rule) for token in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        self._added = {token["content"]: _packed([token["id"]]) for token in added}
        # Of two that start at one place, the longer is meant.
        longest_first = sorted(self._added, key=len, reverse=True)
        self._borders = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD)]
        byte = {chr(b): b for b in plain}
        byte |= {chr(_SHIFTED + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {
            bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token)
        }
        ranks = {token: i for token, i in ranks.items() if i < len(vocabulary) and not token.startswith(b"<|")}
        self._encode = tiktoken.Encoding(
            "bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._words = Memo(self._word, MEMO_WORDS)
        self._words_after = Memo(lambda marks: _packed(self._encode(marks)), MEMO_WORDS)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        if self._borders is None:
            return self._plain(text)
        first, *others = self._borders.split(text)
        parts = [self._plain(first)]
        for token, after in zip(others[::2], others[1::2]):
            parts += self._added[token], self._plain(after)
        return b"".join(parts)

    def _plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        # A space between two other characters always starts a token, so words are encoded one by one.
        first, *words = text.split(" ")
        if not first[-1:].isspace():
            try:
                return b"".join((_packed(self._encode(first)), *map(self._words.__getitem__, words)))
            except _SpaceRun:
                pass
        return _packed(self._encode(text))

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it; marks after its letters are tokens of their own."""
        if not word or word[-1].isspace():
            raise _SpaceRun
        core = word.rstrip(".,")
        if core != word and core.isalpha():
            return self._words[core] + self._words_after[word[len(core) :]]
        return _packed(self._encode(" " + word))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer at ``path``, loaded once in each Python process."""
    return ByteTokenizer(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, each document ending with id 0.

    Columns ``key``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids`` (packed little-endian 32-bit integers). Of a document that is
    cut, the first piece takes what does not fill a whole one. Null texts count as
    empty and give the closing id alone. Null keys and repeated rows are kept.
    """
    kind = docs.schema[key].dataType.simpleString()
    closing = np.array([SEPARATOR_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer).encode
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                rows = []
                for at, value in enumerate(texts.to_pylist(), first):
                    ids = encode(value or "") + closing
                    total = len(ids) // 4
                    start, end = 0, total % capacity or capacity
                    while start < total:
                        part = ids[4 * start : 4 * end]
                        rows.append((at, len(rows) and rows[-1][0] == at and rows[-1][1] + 1 or 0, start, end - start, zlib.crc32(part), part if with_ids else None))
                        start, end = end, end + capacity
                at, piece, start, length, crc, part = zip(*rows)
                columns = [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
                names = [key, "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(part, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(key, text).mapInArrow(cut, schema)


def _largest(counts: Counter, limit: int) -> int:
    return next((w for w in range(limit, 0, -1) if counts[w]), 0)


def reduced(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Martello-Toth reduction: sets that dominate every other set with their longest piece.

    Takes the pieces it fixes out of ``counts``. With one length being looked at, a
    set dominates if the rest of the sequence is filled exactly, if nothing else
    fits, if only one more piece fits and it is the longest such, or if at most two
    more fit and no two of them take more room than the longest single one.
    """
    fixed: list[tuple[tuple[int, ...], int]] = []
    for long in range(capacity, 0, -1):
        while counts[long]:
            counts[long] -= 1  # the piece itself is no partner of its own
            room = capacity - long
            mate = _largest(counts, room)
            small: list[int] = []
            for w in range(1, room + 1):
                small += [w] * min(3 - len(small), counts[w])
                if len(small) == 3:
                    break
            more = next((k for k in range(3, 0, -1) if len(small) >= k and sum(small[:k]) <= room), 0)
            dominated = mate == room or more < 2
            if not dominated and more == 2:
                two = 0
                for w in range(room // 2, 0, -1):
                    if counts[w]:
                        counts[w] -= 1
                        other = _largest(counts, room - w)
                        counts[w] += 1
                        two = max(two, w + other if other else 0)
                dominated = two <= mate
            counts[long] += 1
            if not dominated:
                break
            if not mate:
                fixed.append(((long,), counts[long]))
                counts[long] = 0
            else:
                times = counts[long] // 2 if mate == long else min(counts[long], counts[mate])
                fixed.append(((long, mate), times))
                counts[long] -= times
                counts[mate] -= times
    return fixed


def best_fit(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest pieces first: each goes where the least room is left over."""
    open_: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for long in range(capacity, 0, -1):
        left = counts[long]
        while left:
            room = next((r for r in range(long, capacity) if open_[r]), capacity)
            content, there = open_[room].popitem() if room < capacity else ((), left)
            each = min(left, room // long)  # the tightest place for the next one is beside the last
            times = min(there, left // each)
            if there > times and room < capacity:
                open_[room][content] = there - times
            left -= times * each
            at = open_[room - each * long]
            filled = content + (long,) * each
            at[filled] = at.get(filled, 0) + times
    return [(content, times) for same in open_.values() for content, times in same.items()]


def plan_sequences(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of the sequences as (lengths, number of such sequences)."""
    left = Counter(counts)
    return reduced(left, capacity) + best_fit(left, capacity)


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Sequences are filled without gaps from offset 0. ``order`` names columns that
    make the numbering repeatable; rows equal in all of them may swap places.
    """
    pieces = checkpointed(pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int")))
    # At most capacity * PARTS rows.
    rows = pieces.groupBy("length", "part").count().collect()
    counts: Counter = Counter()
    base = np.zeros((capacity + 1, PARTS), dtype=np.int64)
    for length, part, count in sorted(map(tuple, rows)):
        base[length, part] = counts[length]
        counts[length] += count

    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    taken: Counter = Counter()
    sequence = 0
    for content, times in plan_sequences(counts, capacity):
        offset = 0
        for length in content:
            slots[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = {length: np.array(rows, dtype=np.int64).T for length, rows in slots.items()}

    numbered = pieces.withColumn(
        "number", F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)).cast("long")
    )
    names = [c for c in pieces.columns if c != "part"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part, number = (batch.column(c).to_numpy() for c in ("length", "part", "number"))
            number = number - 1 + base[length, part]
            sequence, offset = np.zeros((2, len(batch)), dtype=np.int64)
            by_length = np.argsort(length, kind="stable")
            for rows in np.split(by_length, np.flatnonzero(np.diff(length[by_length])) + 1):
                if len(rows):
                    first, start, place = places[int(length[rows[0]])]
                    at = np.searchsorted(first, number[rows], side="right") - 1
                    sequence[rows] = start[at] + number[rows] - first[at]
                    offset[rows] = place[at]
            columns = [batch.column(c) for c in names] + [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "part")
    return numbered.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's pieces with the sequence and place where they go; see :func:`token_pieces`."""
    pieces = token_pieces(docs, tokenizer, capacity, key, text)
    return pack(pieces, capacity, [key, "piece", "ids_crc32"])
