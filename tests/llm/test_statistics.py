"""Histogram rules, collocations and whitening on small tables, against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradebook.llm import divergence, phrases, whitening

DOCS = "doc_id long, text string, lang string"
CLASHING = ("term", "n", "words", "x", "size", "typical", "n_words", "rank")
rng = random.Random(8)
VOCABULARY = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(60)]


def _prose(words: int) -> str:
    text = " ".join(rng.choice(VOCABULARY[: rng.choice((6, 20, 60))]) + rng.choice(("", "", "", "", ",", ".")) for _ in range(words))
    return text.capitalize()


@pytest.fixture(scope="module")
def docs(spark):
    odd = [None, "", " \n\t ", "One", "the same line\nthe same line\n\nthe same line \n", "a b c a b c d a b c", "naïve #1 日本 | 😀 $x", "word " * 3000, _prose(20_000)]
    texts = odd + [_prose(rng.randint(1, 300)) for _ in range(60)]
    rows = [(n, t, ("aa", "bb", None)[n % 3]) for n, t in enumerate(texts)]
    rows += [rows[4], (None, texts[5], "aa")]
    return spark.createDataFrame(rows, DOCS).withColumns({c: F.lit(1) for c in CLASHING})


def _base_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {k + i for k in range(len(words) - 2) for i in range(3) if runs[tuple(words[k : k + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_of_documents(docs):
    references = divergence.fit(docs)
    rows = divergence.judged(docs, references).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _base_counts(texts[r["doc_id"]])
    assert divergence.judged(docs.where("false"), references).count() == 0
    assert divergence.fit(docs.where("false")) == {}


def test_untypical_documents_are_found(spark):
    good = [(n, _prose(300), "aa") for n in range(60)]
    shares = [0.4] + [0.01] * 60  # of the words of a second language
    other = [(100 + n, " ".join(rng.choices(["zu", *(w + "o" for w in VOCABULARY)], shares, k=300)), "cc") for n in range(60)]
    bad = [(200, good[0][1].upper(), "aa"), (201, " | ".join(good[1][1].split()), "aa"), (202, "qqq www " * 100, "aa"), (203, other[0][1], "aa")]
    kept = [(300, _prose(300), None), (301, "QQQ " * 300, "dd"), (302, "QQQ!", "aa"), (303, other[1][1], None)]
    frame = spark.createDataFrame(good + other + bad + kept, DOCS)
    typical = {r["doc_id"]: r["typical"] for r in divergence.judged(frame, divergence.fit(frame)).collect()}
    assert [n for n, t in typical.items() if not t] == [r[0] for r in bad]


def test_divergence_is_that_of_the_formula():
    shares = np.array([0.5, 0.3, 0.2, 0.0])
    counts = np.array([[5_000_000, 3_000_000, 2_000_000, 0], [0, 0, 0, 10_000_000]])
    assert divergence.divergence(counts, shares) == pytest.approx([0, 1], abs=1e-5)


def _collocations(rows, longest, least, inside, top):
    counts, totals = Counter(), Counter()
    for row in rows:
        lang = row["lang"] or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), row["text"] or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])], k) for k in range(1, len(words))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for x, y, k in cuts)
        longer = [n for (other, *more), n in counts.items() if other == lang and len(more) > len(words) and n >= least
                  and any(more[k : k + len(words)] == words for k in range(len(more)))]
        if all(100 * n < inside * a for n in longer):
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


@pytest.mark.parametrize("longest, top, per_trie", [(3, 40, 2_000_000), (4, 2000, 100)])
def test_collocations(docs, monkeypatch, longest, top, per_trie):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", per_trie)
    got = sorted(tuple(r) for r in phrases.collocations(docs, longest=longest, top=top).collect())
    assert got == sorted(_collocations(docs.collect(), longest, 10, 50, top))
    assert {r[0] for r in got} == {"aa", "bb", "und"}


def test_more_tries_take_no_more_steps(docs, monkeypatch):
    stored, steps = phrases.checkpointed, []
    monkeypatch.setattr(phrases, "checkpointed", lambda df: steps.append(1) or stored(df))
    taken = []
    for per_trie in (2_000_000, 20):
        monkeypatch.setattr(phrases, "TRIE_PHRASES", per_trie)
        steps.clear()
        assert phrases.collocations(docs).count() > 0
        taken.append(len(steps))
    assert taken[0] == taken[1]


def test_collocations_of_nothing(docs):
    assert phrases.collocations(docs.where("false")).count() == 0
    assert phrases.collocations(docs.where("doc_id < 4")).count() == 0


def test_trie_counts_every_phrase():
    generator = np.random.default_rng(3)
    words = generator.integers(1, 2**63, 500).astype(np.uint64)
    listed = words[np.minimum(generator.geometric(0.02, (5000, 3)), 499)]
    listed[:2500, 2] = 0
    trie = phrases.DoubleArray(np.unique(listed, axis=0))
    text = words[np.minimum(generator.geometric(0.02, 20_000), 499)]
    piece = np.sort(generator.integers(0, 2000, len(text)))
    want = Counter(tuple(text[k : k + s].tolist()) for s in (2, 3) for k in range(len(text) - s + 1) if piece[k] == piece[k + s - 1])
    got = np.bincount(trie.accepted(text, piece), minlength=len(trie.phrases))
    assert got.tolist() == [want[tuple(p[p != 0].tolist())] for p in trie.phrases]


@pytest.mark.parametrize("size, rows", [(1, 5), (3, 2), (6, 4), (12, 3000)])
def test_rank_one_updates_give_the_covariance(size, rows):
    generator = np.random.default_rng(size)
    x = (generator.normal(size=(rows, size)) * np.linspace(1, 90, size)).astype(int) + 1_000_000
    x[:, 0] = 7
    parts = [whitening.Spectrum.empty(size) for _ in range(2)]
    for k in range(0, rows, 500):
        parts[k // 500 % 2].add(x[k : k + 500])
    parts[0].combine(parts[1])
    centred = x - x.mean(axis=0)
    want = centred.T @ centred
    scale = max(1, np.abs(want).max())
    assert parts[0].vectors @ np.diag(parts[0].values) @ parts[0].vectors.T / scale == pytest.approx(want / scale, abs=1e-11)
    assert parts[0].vectors.T @ parts[0].vectors == pytest.approx(np.eye(size), abs=1e-11)


def test_whitening(spark):
    generator = np.random.default_rng(4)
    x = (generator.normal(size=(700, 5)) @ generator.normal(size=(5, 5)) * 40).round() / 64
    odd = [None, [], [None] + [1.0] * 4, [float("nan")] * 5, [float("inf")] * 5, [2.0, 3.0], [4.0, 3.0], [7.0]]
    rows = [(n, v) for n, v in enumerate([*x.tolist(), *odd])] + [(None, x[0].tolist()), (1, x[1].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(20)
    units = frame.select("vec_id", whitening.whole_numbers("embedding", 64, 1_000_000).alias("x")).withColumns({"n": F.lit(0), "size": F.lit(0)})
    got = {r["vec_id"]: r for r in whitening.whiten(units, components=4).collect()}
    assert set(got) == {None, *range(700), 705, 706, 707}
    fitted = np.floor(np.vstack((x, x[:2])) * 64).astype(int) + 1_000_000
    n, centred = len(fitted), fitted - fitted.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    mine = np.array([got[k]["whitened"] for k in range(700)])
    signs = np.sign((mine * want[:700]).sum(axis=0))
    assert mine == pytest.approx(want[:700] * signs, abs=1e-9)
    assert got[3]["explained"] == pytest.approx(values[::-1][:4] / values.sum()) and got[3]["identity_error"] < 1e-9
    assert got[3]["deviation"] == ((n * fitted[3] - fitted.sum(axis=0)) ** 2).sum() and got[3]["n"] == n
    assert np.abs(got[705]["whitened"]) == pytest.approx([1]) and got[707]["whitened"] == []
    assert whitening.whiten(units.where("false")).count() == 0
