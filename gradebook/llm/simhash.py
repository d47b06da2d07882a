"""Near-duplicate documents by SimHash, with Golay-code keys to find close fingerprints.

A text's 64-bit fingerprint has a bit set where more than half of its shingle
hashes have it set; texts that share most shingles differ in few bits. To find
all pairs with at most three differing bits without comparing everything, bits
0-22 and 23-45 are decoded with the perfect (23, 12) Golay code: every 23-bit
word has one codeword within distance three. A segment's keys are the codewords
to which it or a neighbour at distance one decodes: one, or six where the
codeword is three bits away. Segments that differ in at most two bits have a
common neighbour and so a common key.

Three differing bits leave at most two in each of both segments, found by a
pair of Golay keys, or put all three in one segment, found by the other 41 bits
being equal. Candidates that meet under a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.llm.components import connected_components, forest
from gradebook.llm.words import utf8
from gradebook.sources.sinks import checkpointed

MAX_BITS = 3
HASH_SEED = 42
_SEGMENT = 23
_MASK = (1 << _SEGMENT) - 1
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011
# Above this many fingerprints under one key, pairs are no longer compared as one matrix.
_MATRIX = 1024


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) // 255 * 255
    # Sums of up to 255 bits fit a byte, which keeps the first pass narrow.
    parts = bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8)
    return parts.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.int64)


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of one text; fewer words than a shingle: of the whole sequence; none: zero."""
    words = text.lower().split()  # for bytes: A-Z and ASCII white space only
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), HASH_SEED)
    ones = np.zeros(64, dtype=np.int64)
    total = len(words) - shingle + 1
    for first in range(0, total, 100_000):
        part = words[first : first + 100_000 + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle))))
        ones += _set_bits(np.fromiter((digest(g, HASH_SEED) for g in grams), dtype=np.uint64))
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle: int):
    """Column of fingerprints (as signed longs) of the text column; null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        values = [simhash(data[i:j].tobytes(), shingle) for i, j in zip(offsets[:-1], offsets[1:])]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    # Marked so, Spark computes it only for the rows that filters before it leave.
    return fingerprints.asNondeterministic()(F.col(text))


@cache
def _coset_leaders() -> np.ndarray:
    """For each of the 2,048 syndromes, the error of at most three bits that causes it."""
    flips = np.concatenate(([0], 1 << np.arange(_SEGMENT, dtype=np.int64)))
    errors = np.unique(flips[:, None, None] ^ flips[None, :, None] ^ flips[None, None, :])
    leaders = np.zeros(2048, dtype=np.int64)
    leaders[_syndrome(errors)] = errors
    return leaders


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of the 23-bit words, as polynomials over GF(2), by the generator."""
    rest = words.copy()
    for bit in range(_SEGMENT - 1, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def golay_keys(words: np.ndarray) -> np.ndarray:
    """Six columns of key codewords (as their upper 12 bits) for each 23-bit word, with repeats."""
    leaders = _coset_leaders()
    neighbours = np.concatenate(([0], 1 << np.arange(_SEGMENT, dtype=np.int64)))
    near = words[:, None] ^ neighbours[None, :]
    codes = np.sort((near ^ leaders[_syndrome(near)]) >> 11, axis=1)
    new = np.ones(codes.shape, dtype=bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    out = np.repeat(codes[:, :1], 6, axis=1)
    row, col = np.nonzero(new)
    out[row, (np.cumsum(new, axis=1) - 1)[row, col]] = codes[row, col]
    return out


def candidate_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) arrays: fingerprints with at most three differing bits share a key."""
    f = fingerprints.astype(np.int64)
    low, mid, high = f & _MASK, (f >> _SEGMENT) & _MASK, (f >> 2 * _SEGMENT) & 0x3FFFF
    pairs = (golay_keys(low)[:, :, None] << 12 | golay_keys(mid)[:, None, :]).reshape(len(f), 36)
    pairs.sort(axis=1)
    new = np.ones(pairs.shape, dtype=bool)
    new[:, 1:] = pairs[:, 1:] != pairs[:, :-1]
    row, col = np.nonzero(new)
    every = np.arange(len(f))
    # The two highest bits keep the three kinds of keys apart.
    return (
        np.concatenate((row, every, every)),
        np.concatenate((pairs[row, col], 1 << 62 | high << _SEGMENT | low, 1 << 61 | high << _SEGMENT | mid)),
    )


def _close_pairs(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what pairs of at most ``limit`` differing bits join, within one key."""
    if len(values) <= _MATRIX:
        a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= limit)
        return a[a < b], b[a < b]
    # Many: visit what is close to a visited one; each found value leaves the search.
    left, a, b = np.arange(len(values)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = np.bitwise_count(values[left] ^ values[at]) <= limit
            found = left[close]
            left = left[~close]
            queue.extend(found)
            a.append(np.full(len(found), at))
            b.append(found)
    return np.concatenate(a), np.concatenate(b)


def _links(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal keys; the batches are sorted by key."""

    def links(keys: np.ndarray, values: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        # Short runs together: compare each row with the one 1, 2, ... places on.
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(first, len(keys)))
        size_of = np.repeat(sizes, sizes)
        small = size_of <= 16
        k, v, i = keys[small], values[small], ids[small]
        for step in range(1, 16):
            same = np.flatnonzero(k[step:] == k[:-step])
            if not len(same):
                break
            same = same[np.bitwise_count(v[same] ^ v[same + step]) <= limit]
            a.append(i[same])
            b.append(i[same + step])
        for at, size in zip(first[sizes > 16], sizes[sizes > 16]):
            x, y = _close_pairs(values[at : at + size], limit)
            a.append(ids[at + x])
            b.append(ids[at + y])
        a, b = forest(np.concatenate(a), np.concatenate(b))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        now = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
        cut = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
        held = [x[cut:] for x in now]
        if cut:
            yield links(*(x[:cut] for x in now))
    if len(held[0]):
        yield links(*held)


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it is in.

    Returns ``key``, ``fingerprint`` (long) and ``component_id``: the smallest key
    that can be reached over fingerprints with at most ``max_bits`` (0 to 3)
    differing bits. Null texts count as empty; texts without a word share
    fingerprint zero. Repeated rows are returned as often as they come. A row
    without a key joins no group and gets no ``component_id`` of its own; other
    columns are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    marked = checkpointed(
        docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        .select("id", fingerprint_column("text", shingle).alias("fingerprint"))
    )
    # Copies have one fingerprint, so from here each is compared once.
    values = checkpointed(marked.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("first")))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 20_000):
                part = batch.slice(at, 20_000)
                row, code = candidate_keys(part.column(0).to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row))],
                    ["code", "fingerprint", "first"],
                )

    keyed = values.mapInArrow(keys, "code long, fingerprint long, first long")
    links = (
        keyed.repartition("code").sortWithinPartitions("code")
        .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")
    )
    groups = connected_components(links)
    found = values.join(groups, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return marked.join(found, "fingerprint", "left").select(
        F.col("id").alias(key), "fingerprint",
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def one_of_each(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with the row of the smallest key of each group of near duplicates, and all rows without a key.

    Rows are judged by their own text, also where several share a key.
    """
    groups = checkpointed(near_duplicate_groups(docs, key, text, shingle, max_bits).where(F.col(key).isNotNull()))
    first = groups.groupBy("component_id").agg(F.min(F.struct(key, "fingerprint")).alias("first")).select("first.*")
    rows = groups.groupBy(F.col(key).alias("kept_key")).agg(F.count(F.lit(1)).alias("rows_of_key"))
    kept = first.withColumnsRenamed({key: "kept_key", "fingerprint": "kept_fingerprint"}).join(rows, "kept_key")
    joined = docs.join(kept, F.col(f"`{key}`") == F.col("kept_key"))
    shared = (
        joined.where("rows_of_key > 1").where(fingerprint_column(text, shingle) == F.col("kept_fingerprint"))
        .dropDuplicates(["kept_key", "kept_fingerprint"])
    )
    found = joined.where("rows_of_key = 1").unionByName(shared).drop("kept_key", "kept_fingerprint", "rows_of_key")
    return found.unionByName(docs.where(F.col(key).isNull()))


def hex_fingerprint(column: str):
    """The fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(F.col(column)), 16, "0"))
