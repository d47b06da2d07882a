"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are compared only within cells. Two vectors of a small angle can still lie
on both sides of a border between cells, so each vector also visits every cell
whose border is closer than that angle; no pair is lost. The centres come from a
bounded sample and change only the speed, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.llm.components import connected_components, forest
from gradebook.sources.sinks import checkpointed

# Vectors the centres are fitted on, at most, and vectors per cell aimed at.
SAMPLE = 20_000
CELL = 2_000
MAX_CELLS = 4_096
# Vectors of a cell that one task holds; larger cells are split over several tasks.
BLOCK = 4_000


def spherical_means(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centres of unit length for vectors of unit length."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return np.unique(centres, axis=0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _near_cells(vectors: np.ndarray, centres: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector, cell, whether at home) for the own cell and each whose border is close enough."""
    to_centres = vectors @ centres.T
    home = np.argmax(to_centres, axis=1)
    every = np.arange(len(vectors))
    # Distance of a unit vector from the plane between two centres is the sine of its angle to it.
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
    border = (to_centres[every, home][:, None] - to_centres) / between[home]
    near = border <= np.sqrt(1 - similarity**2) + 1e-9
    near[every, home] = True
    row, cell = np.nonzero(near)
    return row, cell, home[row] == cell


def _compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links of the vectors at home in each (cell, block), which come sorted with these first."""

    def result(kind: int, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(a), kind, np.int32)), pa.array(a), pa.array(b)], ["kind", "a", "b"])

    group, home, ids, counts, links = None, [], np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def finished() -> Iterator[pa.RecordBatch]:
        if len(ids):
            yield result(0, ids, counts)
        if links:
            yield result(1, *forest(*(np.concatenate(x) for x in zip(*links))))

    for batch in batches:
        cell, block, visits, first, copies = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(5))
        keys = np.stack((cell, block, visits), axis=1)
        cuts = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]))
        for i, j in zip(cuts[:-1], cuts[1:]):
            if group != (cell[i], block[i]):
                yield from finished()
                group, home, ids, counts, links = (cell[i], block[i]), [], np.zeros(0, np.int64), np.zeros(0, np.int64), []
            # All vectors of one cell have the same length.
            vectors = _matrix(batch.column(5).slice(i, j - i))
            if not visits[i]:
                home.append(vectors)
                ids, counts = np.concatenate((ids, first[i:j])), np.zeros(len(ids) + j - i, np.int64)
                continue
            if len(home) > 1:
                home = [np.concatenate(home)]
            for at in range(i, j if home else i, 1_000):
                x, y = np.nonzero(home[0] @ vectors[at - i : at - i + 1_000].T >= similarity)
                other = ids[x] != first[at + y]
                x, y = x[other], y[other]
                np.add.at(counts, x, copies[at + y])
                if len(x):
                    links.append(forest(ids[x], first[at + y]))
            if len(links) > 64:
                links = [forest(*(np.concatenate(k) for k in zip(*links)))]
    yield from finished()


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", similarity: float = 0.95
) -> DataFrame:
    """Every vector with its number of links and its group.

    Two vectors are linked if their cosine, in double precision, is at least
    ``similarity``. Returns ``key``, ``n_links``, ``component_id`` (smallest key
    reachable over links, itself included) and ``kept`` (whether it is that one).
    Vectors that are null, empty, zero or hold a null or non-finite component have
    no links. Only vectors of one length are compared with each other. Rows without a
    key are returned with null results. Other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = (
        "id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    )
    # Copies are compared once and counted with their number.
    distinct = checkpointed(
        rows.where(sound).groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    members = rows.where(sound).select("id", "vector").join(distinct, "vector").select("id", "first", "copies")
    found = _linked(distinct, similarity)
    linked = members.join(found.withColumnRenamed("a", "first"), "first", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    alone = rows.where(f"NOT coalesce({sound}, false)").selectExpr(
        "id", "if(id IS NULL, NULL, 0L) AS n_links", "id AS component_id"
    )
    return linked.unionByName(alone).select(
        F.col("id").alias(key), F.col("n_links").cast("long").alias("n_links"),
        F.col("component_id").cast("long").alias("component_id"), (F.col("id") == F.col("component_id")).alias("kept"),
    )


def _centres(distinct: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For every length of vectors, the number of its first cell and the cells' centres."""
    found, first = {}, 0
    for size, total in distinct.groupBy(F.size("vector")).count().orderBy("size(vector)").collect():
        centres = np.eye(1, size)
        if total > CELL:
            sample = distinct.where(F.size("vector") == size).orderBy(F.xxhash64("first"), "first").limit(SAMPLE).select("vector").toArrow()
            centres = spherical_means(_unit(_matrix(sample.column(0).combine_chunks())), min(MAX_CELLS, -(-total // CELL)))
        found[size] = (first, centres)
        first += len(centres)
    return found


def _linked(distinct: DataFrame, similarity: float) -> DataFrame:
    """``a``, ``links`` and ``component`` of distinct vectors."""
    centres = _centres(distinct)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for size in np.unique(sizes):
                same, (number, middles) = np.flatnonzero(sizes == size), centres[int(size)]
                for at in range(0, len(same), 2_000):
                    part = batch.take(pa.array(same[at : at + 2_000]))
                    unit = _unit(_matrix(part.column(0)))
                    row, cell, home = _near_cells(unit, middles, similarity)
                    offsets = pa.array(np.arange(0, len(row) * unit.shape[1] + 1, unit.shape[1], dtype=np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((number + cell).astype(np.int32)), pa.array(home), *(part.column(k).take(pa.array(row)) for k in (1, 2)),
                         pa.ListArray.from_arrays(offsets, pa.array(unit[row].ravel()))],
                        ["cell", "home", "first", "copies", "unit"],
                    )

    placed = distinct.select("vector", "first", "copies").mapInArrow(
        assign, "cell int, home boolean, first long, copies long, unit array<double>"
    )
    # One row per cell: how many blocks its own vectors are dealt over.
    at_home = placed.where("home").groupBy("cell").count().collect()
    split = {r["cell"]: -(-r["count"] // BLOCK) for r in at_home} or {0: 0}
    blocks = F.element_at(F.create_map(*(F.lit(x) for pair in split.items() for x in pair)), F.col("cell"))
    placed = placed.withColumn("blocks", F.coalesce(blocks, F.lit(0)))
    own = placed.where("home").select("cell", F.pmod(F.xxhash64("first"), "blocks").cast("int").alias("block"), F.lit(0).alias("visits"), "first", "copies", "unit")
    all_ = placed.where("blocks > 0").select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block"), F.lit(1).alias("visits"), "first", "copies", "unit")
    compared = checkpointed(
        own.unionByName(all_).repartition("cell", "block").sortWithinPartitions("cell", "block", "visits")
        .mapInArrow(lambda batches: _compare(batches, similarity), "kind int, a long, b long")
    )
    groups = connected_components(compared.where("kind = 1").select("a", "b"))
    return compared.where("kind = 0").select("a", F.col("b").alias("links")).join(
        groups.withColumnRenamed("node", "a"), "a", "left"
    )
