"""Document fingerprints by one-permutation MinHash, in Spark expressions only.

Each shingle is hashed once. The hash's first bits choose one of 256 bins and the
bin keeps its smallest hash. An empty bin takes the value of another one, found by
a sequence of universal hash functions that is the same for every document (optimal
densification). Of each bin the lowest eight bits are stored; two unrelated bins
agree on them once in 256 times, for which the likeness is corrected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
BITS = 8
WHITE_SPACE = " \t\n\x0b\f\r"
# Hash functions tried for an empty bin before all filled bins are ranked.
PROBES = 12
_REST = 64 - 8
_ENDS = (1 << _REST) - 1
_BYTES = 64 // BITS


def _probes() -> list[tuple[int, int]]:
    rng = np.random.default_rng(17)
    return [(int(a) * 2 + 1, int(b)) for a, b in rng.integers(1, BINS // 2, (PROBES, 2))]


def with_fingerprint(docs: DataFrame, text: str, name: str, shingle: int = 5) -> DataFrame:
    """``docs`` with the column ``name``: the packed fingerprint (32 longs) of column ``text``.

    Shingles are ``shingle`` consecutive words; a text with fewer words is one shingle.
    Null and empty texts have the fingerprint of the empty text. Equal texts have
    equal fingerprints. Store the result before filtering on ``name``: Spark moves
    such a filter below the steps and then repeats them for every shingle.
    """
    # The steps are separate columns so that each array is computed once.
    words, codes, least, filled = (f"{name}__{step}" for step in ("words", "codes", "least", "filled"))
    ends = F.array(*(F.lit(int(np.uint64(b << _REST | _ENDS).view(np.int64))) for b in range(BINS)))
    space = F.split(F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE_SPACE)), f"[{WHITE_SPACE}]+")
    steps = docs.withColumn(words, space)
    steps = steps.withColumn(codes, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(shingle))),
    )).drop(words)
    # With the largest value of every bin mixed in, the first of each bin is its minimum or marks it empty.
    steps = steps.withColumn(codes, F.sort_array(F.concat(codes, ends)))
    first = F.filter(codes, lambda x, i: (i == 0) | (
        F.shiftrightunsigned(x, _REST) != F.shiftrightunsigned(F.get(F.col(codes), i - 1), _REST)
    ))
    steps = steps.withColumn(least, first).drop(codes)
    steps = steps.withColumn(least, F.transform(least, lambda x: F.when(x.bitwiseAND(F.lit(_ENDS)) != _ENDS, x)))
    steps = steps.withColumn(filled, F.array_compact(least))

    def donor(x: Column, k: Column) -> Column:
        tried = (F.get(F.col(least), (k * a + b).bitwiseAND(F.lit(BINS - 1))) for a, b in _probes())
        ranked = F.array_min(F.transform(
            filled, lambda y: F.struct(F.xxhash64(k, F.shiftrightunsigned(y, _REST)).alias("rank"), y.alias("value"))
        ))
        return F.coalesce(x, *tried, ranked["value"])

    steps = steps.withColumn(least, F.transform(least, donor)).drop(filled)
    packed = F.transform(F.sequence(F.lit(0), F.lit(BINS // _BYTES - 1)), lambda g: reduce(
        Column.bitwiseOR,
        (F.shiftleft(F.get(F.col(least), g * _BYTES + k).bitwiseAND(F.lit((1 << BITS) - 1)), k * BITS) for k in range(_BYTES)),
    ))
    return steps.withColumn(name, packed).drop(least)


def as_text(packed: str) -> Column:
    """A packed fingerprint as lowercase hexadecimal digits."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles of two packed fingerprints, 0 to 1.

    The standard error is at most 1 / (2 * sqrt(256)), about 0.03.
    """
    def different(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for step in (4, 2, 1):  # the lowest bit of each byte gathers the other seven
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    missed = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda total, x: total + x)
    by_chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (1 - missed / BINS - by_chance) / (1 - by_chance))
