"""Whitening embeddings: principal components of equal spread.

One pass reads the vectors and keeps their covariance only as a spectrum. Every task
updates its own by centred rank-one updates; each solves the secular equation for the
new eigenvalues, after deflation has set aside what does not change. A batch of rows
is first folded into at most as many rows as there are dimensions (QR), which have
the same effect. Spectra of different tasks are combined by the same updates, eight
at a time.

Rounding adds up over many updates, so a second pass projects the data, centred with
their exact sums, on the found components and solves that small problem anew
(Rayleigh-Ritz). The third pass whitens.

Vectors hold whole numbers (see :func:`whole_numbers`), so that counts, sums and
deviations are exact however the rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.sources.sinks import checkpointed

# Rows folded into one set of updates, and spectra combined by one task.
BATCH = 8_192
FAN_IN = 8
# Components with a smaller share of the largest variance hold nothing but rounding.
LEAST_SHARE = 1e-13
_EPS = np.finfo(float).eps
_SPECTRUM = "size int, n long, sums array<long>, values array<double>, vectors array<double>"


def whole_numbers(vector: str, scale: int, offset: int = 0) -> Column:
    """``floor(scale * x) + offset`` of every entry; null if any entry is null or not finite."""
    entries = F.col(vector).cast("array<double>")
    sound = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(entries, lambda x: F.floor(x * scale) + F.lit(offset).cast("long")))


def rank_one(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``row``'s outer product."""
    z = vectors.T @ row
    size = z @ z
    if size == 0:
        return values, vectors
    small = 8 * _EPS * max(abs(values[-1]), size)
    # Deflation: within equal eigenvalues, one direction can take the whole row.
    vectors = vectors.copy()
    edges = np.flatnonzero(np.diff(values) > small) + 1
    for i, j in zip(np.append(0, edges), np.append(edges, len(values))):
        if j - i > 1:
            length = np.copysign(np.linalg.norm(z[i:j]), -z[j - 1])
            mirror = z[i:j].copy()
            mirror[-1] -= length
            norm = mirror @ mirror
            if norm > 0:
                vectors[:, i:j] -= np.outer(vectors[:, i:j] @ mirror, 2 * mirror / norm)
                z[i:j] = 0
                z[j - 1] = length
    # Deflation: directions that the row hardly touches stay.
    moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > small)
    if not len(moved):
        return values, vectors
    d, z = values[moved], z[moved]
    origin, shift = _secular_roots(d, z)
    # gap[i, j]: new eigenvalue j minus old eigenvalue i, without cancellation.
    gap = (d[origin][None, :] - d[:, None]) + shift[None, :]
    # The row for which the computed eigenvalues are exact; it keeps the eigenvectors orthogonal.
    old = d[None, :] - d[:, None]
    np.fill_diagonal(old, 1)
    with np.errstate(divide="ignore"):
        z = np.copysign(np.exp((np.log(np.abs(gap)).sum(axis=1) - np.log(np.abs(old)).sum(axis=1)) / 2), z)
    turn = z[:, None] / np.where(gap == 0, _EPS * small, gap)
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[moved] = d[origin] + shift
    vectors[:, moved] = vectors[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(z^2 / (d - x))``, one above each ``d``, as the nearer ``d`` and the distance from it."""
    width = np.append(np.diff(d), z @ z)
    squares = (z * z)[:, None]

    def value(origin: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return 1 + (squares / ((d[:, None] - d[origin][None, :]) - shift[None, :])).sum(axis=0)

    every = np.arange(len(d))
    # The function rises between two poles, so its sign half way tells the nearer one.
    upper = (value(every, width / 2) < 0) & (every < len(d) - 1)
    origin = every + upper
    low, high = np.where(upper, -width / 2, 0), np.where(upper, 0, np.where(every < len(d) - 1, width / 2, width))
    for _ in range(60):
        middle = (low + high) / 2
        with np.errstate(divide="ignore"):
            above = value(origin, middle) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return origin, np.where(upper, low, high)


@dataclass
class Spectrum:
    """Count, exact sums, and eigenvalues and eigenvectors of the summed outer products about the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def _absorb(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors, given by their sums and by rows with their outer products about their own mean."""
        if self.n and n:
            # The means' distance, from whole numbers where they fit and without subtracting large means.
            apart = (sums // n - self.sums // self.n) + ((sums % n) / n - (self.sums % self.n) / self.n)
            rows = np.vstack((rows, apart * np.sqrt(self.n / (self.n + n) * n)))
        for row in rows:
            self.values, self.vectors = rank_one(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, vectors: np.ndarray) -> None:
        """Add whole-number vectors, one per row."""
        n, sums = len(vectors), vectors.sum(axis=0)
        centred = (vectors - sums // n) - (sums % n) / n
        self._absorb(n, sums, np.linalg.qr(centred, mode="r") if n > centred.shape[1] else centred)

    def combine(self, other: Spectrum) -> None:
        self._absorb(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_size(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows of one vector length at a time, at most ``BATCH``."""
    sizes = batch.column(column).value_lengths().to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for at in range(0, len(rows), BATCH):
            yield int(size), batch.take(pa.array(rows[at : at + BATCH]))


def _rows(spectra: dict[int, Spectrum]) -> Iterator[pa.RecordBatch]:
    for size, s in spectra.items():
        columns = [[size], [s.n], [s.sums.tolist()], [s.values.tolist()], [s.vectors.ravel().tolist()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())))], ["size", "n", "sums", "values", "vectors"])


def _combined(rows: Iterator[dict]) -> dict[int, Spectrum]:
    spectra: dict[int, Spectrum] = {}
    for row in rows:
        size = row["size"]
        part = Spectrum(row["n"], np.array(row["sums"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))
        if size in spectra:
            spectra[size].combine(part)
        else:
            spectra[size] = part
    return spectra


def spectra(vectors: DataFrame) -> dict[int, Spectrum]:
    """The spectrum of the column ``x`` (arrays of longs) for every length that occurs."""

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Spectrum] = {}
        for batch in batches:
            for size, part in _by_size(batch, 0):
                found.setdefault(size, Spectrum.empty(size)).add(_matrix(part.column(0)))
        yield from _rows(found)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(_combined(row for batch in batches for row in batch.to_pylist()))

    parts = checkpointed(vectors.select("x").mapInArrow(decompose, _SPECTRUM))
    left = parts.count()
    while left > FAN_IN:
        # Each task takes about so many spectra of one length; at least one of each length is left.
        left = -(-left // FAN_IN)
        parts = checkpointed(parts.repartition(left).mapInArrow(combine, _SPECTRUM))
    return _combined(row.asDict() for row in parts.orderBy("size", "n").toLocalIterator())


def _grams(vectors: DataFrame, rows: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Sums of outer products of ``rows(length, vectors)`` per length, added up over all tasks."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in _by_size(batch, 0):
                y = rows(size, _matrix(part.column(0)))
                found[size] = found.get(size, 0) + y.T @ y
        for size, gram in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(gram.size, size, np.int32)), pa.array(np.arange(gram.size)), pa.array(gram.ravel())], ["size", "at", "value"]
            )

    sums = vectors.select("x").mapInArrow(products, "size int, at long, value double").groupBy("size", "at").agg(F.sum("value").alias("value"))
    table = sums.toArrow().sort_by([("size", "ascending"), ("at", "ascending")])
    size, value = table["size"].to_numpy(), table["value"].to_numpy()
    grams = {int(k): value[size == k] for k in np.unique(size)}
    return {k: g.reshape(int(np.sqrt(len(g))), -1) for k, g in grams.items()}


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "x", components: int = 32) -> DataFrame:
    """Every vector's place along the first ``components`` principal components, scaled to unit variance.

    ``vector`` is an array of longs. Returns ``key``, ``n`` (vectors fitted on),
    ``deviation`` (the sum of ``(n * x - sums)^2``, exact; null if it does not fit a
    long), ``whitened`` and ``explained`` (arrays with an entry per component, by falling
    variance; ``explained`` is its share of the whole) and ``identity_error`` (largest
    entry of the whitened vectors' covariance minus the identity). Null and empty vectors
    and those with a null entry are left out. Vectors of different lengths are fitted
    apart. Components without any variance are left out, so equal vectors have none.
    Null keys and repeated rows are kept; other columns are ignored.
    """
    rows = vectors.select(F.col(key), F.col(vector).cast("array<long>").alias("x")).where("size(x) > 0 AND forall(x, e -> e IS NOT NULL)")
    found = spectra(rows)
    for spectrum in found.values():
        spectrum.vectors = np.linalg.qr(spectrum.vectors)[0]

    def centred(size: int, x: np.ndarray) -> np.ndarray:
        n, sums = found[size].n, found[size].sums
        return (x - sums // n) - (sums % n) / n

    turns, shares = {}, {}
    for size, gram in _grams(rows, lambda size, x: centred(size, x) @ found[size].vectors).items():
        values, inner = np.linalg.eigh(gram / found[size].n)
        values, inner = values[::-1], inner[:, ::-1]
        kept = np.flatnonzero(values > LEAST_SHARE * max(values[0], 0))[:components]
        shares[size] = values[kept] / values.sum() if len(kept) else np.zeros(0)
        turns[size] = found[size].vectors @ inner[:, kept] / np.sqrt(values[kept])

    covariances = _grams(rows, lambda size, x: centred(size, x) @ turns[size])
    errors = {size: float(np.abs(g / found[size].n - np.eye(len(g))).max(initial=0)) for size, g in covariances.items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part in _by_size(batch, 1):
                x = _matrix(part.column(1))
                n, turned = found[size].n, centred(size, x) @ turns[size]
                away = n * x - found[size].sums
                fits = np.square(away, dtype=float).sum(axis=1) < 2.0**63
                deviation = pa.array(np.square(away).sum(axis=1), mask=~fits)
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * turned.shape[1])
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(v).ravel())) for v in (turned, np.tile(shares[size], (len(x), 1)))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(x), n)), deviation, *lists, pa.array(np.full(len(x), errors.get(size, 0.0)))],
                    [key, "n", "deviation", "whitened", "explained", "identity_error"],
                )

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(
        project, f"`{key}` {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    )
