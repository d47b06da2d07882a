"""Removing passages that repeat across documents, by sorted windows partitioned by prefix.

A passage of ``window`` words is repeated if it also starts in a document with a
smaller id. Only suffixes that can take part in a repeat are compared:

1. Every window is filed under a short prefix chosen by its content: of the word
   groups inside it, the one with the smallest hash. Equal windows choose alike, and
   neighbouring windows mostly choose the same, so one row stands for several.
2. Rows whose prefix is in one document only cannot repeat and go. The others fetch
   their words, and equal passages are merged, keeping the smallest id.
3. Suffixes under one prefix meet in one task. Longer prefixes split them further
   until a part fits in memory; each part is sorted by the first ``window`` words.
   Suffixes equal in these are the repeats; each group knows its smallest id.
4. The repeats go back to every place where they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.disk import release_shuffles
from gradebook.llm.words import blocks, gram_hashes, utf8, word_bounds, word_hashes
from gradebook.sources.sinks import checkpointed

WINDOW = 13
# Words in the prefixes that windows are filed under.
PREFIX = 4
# Suffixes sorted at a time.
SUBTREE = 200_000


def window_runs(texts: pa.Array, window: int, prefix: int) -> tuple[np.ndarray, ...]:
    """(text, first word, windows, prefix hash) of neighbouring windows filed under one prefix."""
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets)
    if len(starts) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    grams = gram_hashes(word_hashes(data, starts, ends), prefix)
    width, low = window - prefix + 1, grams
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    text = np.repeat(np.arange(len(texts)), np.diff(first))[: len(low)]
    whole = np.flatnonzero(np.arange(len(low)) + window <= first[1:][text])
    low, text = low[whole], text[whole]
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], whole[at] - first[text[at]], np.diff(np.append(at, len(whole))), low[at].view(np.int64)


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with its second column, the text, compressed, which is what moves between tasks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                data, offsets = utf8(texts)
                parts = [
                    zlib.compress(data[i:j], 1) if there else None
                    for i, j, there in zip(offsets[:-1], offsets[1:], texts.is_valid().to_pylist())
                ]
                rows = batch.slice(at, len(texts))
                yield rows.set_column(1, "packed", pa.array(parts, pa.binary()))

    first, _, *others = docs.schema.fields
    return docs.mapInArrow(pack, T.StructType([first, T.StructField("packed", T.BinaryType()), *others]))


def _with_part(docs: DataFrame) -> DataFrame:
    """``docs`` with ``part``, which tells different texts of one ``id`` apart; zero where an id has one row."""
    repeated = checkpointed(
        docs.where("id IS NOT NULL").groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("again"))
    )
    part = F.when(F.col("again"), F.xxhash64("text")).otherwise(F.lit(0).cast("long"))
    return docs.join(repeated, "id", "left").withColumn("part", part).drop("again")


def _runs(docs: DataFrame, window: int, prefix: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                text, start, count, code = window_runs(texts, window, prefix)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code), *(batch.column(k).take(pa.array(at + text)) for k in (0, 2)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["code", "id", "part", "start", "count"],
                )

    return docs.select("id", "text", "part").mapInArrow(find, "code long, id long, part long, start int, count int")


def _passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of each document's candidate runs, joined by single spaces."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            ids, parts, starts, counts, codes, texts = [], [], [], [], [], []
            for id_, number, packed, runs in zip(*(part[c].to_pylist() for c in ("id", "part", "packed", "runs"))):
                words = zlib.decompress(packed).split()
                for run in runs:
                    start, count = run["start"], run["count"]
                    ids.append(id_)
                    parts.append(number)
                    starts.append(start)
                    counts.append(count)
                    codes.append(run["code"])
                    texts.append(b" ".join(words[start : start + count + window - 1]))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (codes, ids, parts)), pa.array(starts, pa.int32()), pa.array(counts, pa.int32()), pa.array(texts, pa.binary())],
                ["code", "id", "part", "start", "count", "passage"],
            )


def _by_prefix(words: np.ndarray, suffixes: np.ndarray, window: int, depth: int = 0) -> Iterator[np.ndarray]:
    """Suffixes in parts of at most ``SUBTREE``, split by ever longer prefixes."""
    if len(suffixes) <= SUBTREE or depth == window:
        yield suffixes
        return
    suffixes = suffixes[np.argsort(words[suffixes + depth], kind="stable")]
    edges = np.flatnonzero(np.diff(words[suffixes + depth])) + 1
    held = 0
    for i, j in zip(np.append(0, edges), np.append(edges, len(suffixes))):
        if j - held > SUBTREE:
            if i > held:
                yield suffixes[held:i]
            held = i
            if j - i > SUBTREE:
                yield from _by_prefix(words, suffixes[i:j], window, depth + 1)
                held = j
    if held < len(suffixes):
        yield suffixes[held:]


def lowest_owner(words: np.ndarray, suffixes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """For each suffix, the smallest owner of a suffix with the same first ``window`` words."""
    lowest = np.empty(len(words), dtype=np.int64)
    of = np.empty(len(words), dtype=np.int64)
    of[suffixes] = owner
    for part in _by_prefix(words, suffixes, window):
        columns = [words[part + k] for k in range(window)]
        order = np.lexsort(columns[::-1])
        common = np.zeros(len(part), dtype=np.int64)  # words shared with the suffix before, up to window
        alike = np.ones(len(part) - 1, dtype=bool)
        for column in columns:
            alike &= column[order[1:]] == column[order[:-1]]
            common[1:] += alike
        nodes = np.flatnonzero(common < window)  # a node of the wanted depth holds all up to the next one
        low = np.minimum.reduceat(of[part[order]], nodes)
        lowest[part[order]] = np.repeat(low, np.diff(np.append(nodes, len(part))))
    return lowest[suffixes]


def _subtrees(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each distinct passage with the smallest id of each of its windows; input sorted by prefix."""

    def repeats(table: pa.Table) -> pa.RecordBatch:
        data, offsets = utf8(table["passage"].cast(pa.string()))
        starts, ends, first = word_bounds(data, offsets)
        counts = np.diff(first) - window + 1
        border = np.concatenate(([0], np.cumsum(counts)))
        suffixes = np.arange(border[-1]) + np.repeat(first[:-1] - border[:-1], counts)
        low = lowest_owner(word_hashes(data, starts, ends), suffixes, np.repeat(table["low"].to_numpy(), counts), window)
        # Neighbouring windows with the same smallest id give one entry.
        new = np.ones(len(low), dtype=bool)
        new[1:] = low[1:] != low[:-1]
        new[border[:-1]] = True
        at = np.flatnonzero(new)
        place = at - np.repeat(border[:-1], np.diff(np.searchsorted(at, border)))
        entries = pa.StructArray.from_arrays(
            [pa.array(place.astype(np.int32)), pa.array(np.diff(np.append(at, len(low))).astype(np.int32)), pa.array(low[at])],
            ["at", "windows", "low"],
        )
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, border).astype(np.int32)), entries)
        return pa.RecordBatch.from_arrays([table["code"].combine_chunks(), table["mark"].combine_chunks(), lists], ["code", "mark", "lows"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        codes = batch.column(0).to_numpy()
        cut = int(np.searchsorted(codes, codes[-1])) if len(codes) else 0
        if cut or held and len(codes) and held[-1].column(0)[-1].as_py() != codes[0]:
            yield repeats(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        if len(codes):
            held.append(batch.slice(cut))
    if held:
        yield repeats(pa.Table.from_batches(held))


def _candidates(docs: DataFrame, window: int, prefix: int) -> DataFrame:
    """Passages whose prefix is in more than one document, with the places where they occur."""
    runs = _runs(docs.where("id IS NOT NULL"), window, prefix)
    # Grouped minima are combined before rows move, so a passage that very many documents share is no burden.
    shared = checkpointed(
        runs.groupBy("code").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("code")
    )
    release_shuffles(docs.sparkSession)
    runs = (
        runs.join(shared, "code", "left_semi")
        .groupBy("id", "part").agg(F.collect_set(F.struct("code", "start", "count")).alias("runs"))
    )
    return (
        _packed(docs.where("id IS NOT NULL AND text IS NOT NULL")).join(runs, ["id", "part"])
        .mapInArrow(lambda b: _passages(b, window), "code long, id long, part long, start int, count int, passage binary")
        .withColumn("mark", F.xxhash64("passage"))
    )


def _covered(passages: DataFrame, window: int) -> DataFrame:
    """``id``, ``part`` and ``removed`` from the repeats among the candidate passages."""
    lows = (
        passages.groupBy("code", "mark", "passage").agg(F.min("id").alias("low"))
        .repartition("code").sortWithinPartitions("code")
        .mapInArrow(lambda b: _subtrees(b, window), "code long, mark long, lows array<struct<at: int, windows: int, low: long>>")
    )
    ranges = passages.select("id", "part", "start", "code", "mark").join(lows, ["code", "mark"]).where("exists(lows, x -> x.low < id)").selectExpr(
        "id", "part",
        f"""transform(filter(lows, x -> x.low < id), x ->
            named_struct('first', start + x.at, 'end', start + x.at + x.windows + {window - 1})) AS ranges""",
    )
    return ranges.groupBy("id", "part").agg(F.flatten(F.collect_list("ranges")).alias("removed"))


def repeated_windows(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX) -> DataFrame:
    """``id``, ``part`` and ``removed``: the ranges (first word, end) that repeats cover, for texts with any.

    ``docs`` has columns ``id`` (long), ``part`` (see :func:`_with_part`) and ``text``.
    """
    passages = checkpointed(_candidates(docs, window, prefix))
    release_shuffles(docs.sparkSession)
    removed = checkpointed(_covered(passages, window))
    release_shuffles(docs.sparkSession)
    return removed


def _cut(text: bytes, ranges: list[dict] | None) -> tuple[int, int, bytes, bytes]:
    """Words, removed words, the kept words joined by spaces, and the text without the removed ones."""
    if not ranges:
        words = text.split()
        return len(words), 0, b" ".join(words), text
    data = np.frombuffer(text, dtype=np.uint8)
    starts, _, _ = word_bounds(data, np.array([0, len(data)]))
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    for r in ranges:
        change[min(r["first"], len(starts))] += 1
        change[min(r["end"], len(starts))] -= 1
    keep = np.cumsum(change[:-1]) == 0
    # A removed word takes the white space after it along.
    borders = np.concatenate(([0], np.flatnonzero(np.diff(keep)) + 1, [len(keep)]))
    edge = np.append(starts, len(text))
    parts = [text[edge[i] : edge[j]] for i, j in zip(borders[:-1], borders[1:]) if keep[i]]
    rest = text[: edge[0]] + b"".join(parts)
    return len(starts), int((~keep).sum()), b" ".join(rest.split()), rest


def without_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, prefix: int = PREFIX
) -> DataFrame:
    """Every document without the words of windows that also start in one with a smaller key.

    Returns ``key`` (a whole number), ``n_words``, ``n_removed``, ``kept`` (the kept
    words joined by single spaces), ``text`` (as it was, without the removed words
    and the white space after each) and ``row``, the
    other columns as they came. Windows
    are judged on the input. Null texts have no words and stay null; rows without a
    key stay as they are. Rows that share a key count as one document, but each keeps its
    own text.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = _with_part(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.struct(*others).alias("row")))
    removed = repeated_windows(rows.select("id", "text", "part"), window, prefix)
    carried = _packed(rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                packed, ranges = part["packed"].to_pylist(), part["removed"].to_pylist()
                rows = [(0, 0, b"", None) if p is None else _cut(zlib.decompress(p), r) for p, r in zip(packed, ranges)]
                n, gone, kept, rest = zip(*rows)
                columns = [part["row"], pa.array(n, pa.int64()), pa.array(gone, pa.int64())]
                columns += [pa.array(x, pa.binary()).cast(pa.string()) for x in (kept, rest)]
                yield pa.RecordBatch.from_arrays([part["id"], *columns], ["id", "row", "n_words", "n_removed", "kept", "text"])

    fields = [T.StructField("id", T.LongType()), carried.schema["row"], *(T.StructField(c, T.LongType()) for c in ("n_words", "n_removed"))]
    fields += [T.StructField(c, T.StringType()) for c in ("kept", "text")]
    return carried.join(removed, ["id", "part"], "left").mapInArrow(cut, T.StructType(fields)).withColumnRenamed("id", key)
