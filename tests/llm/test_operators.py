"""The text operators on small tables, against brute-force versions and round trips.

All texts, chat turns and labels are made up for the tests.
"""

from __future__ import annotations

import os
import random
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gradebook.llm import (
    chat, components, language, licences, minhash, packing, pieces, quality, simhash, substrings, vectors,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns whose names operators use for their own results.
CLASHING = ("id", "first", "fingerprint", "component_id", "length", "piece", "language", "row", "removed")
rng = random.Random(4)
VOCABULARY = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(300)]


def _prose(words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


def _texts() -> list[str | None]:
    base = _prose(120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    shared = _prose(30)
    return [None, "", " \n\t ", "one", "one", base, base, near, _prose(40) + " " + shared + "\n" + _prose(5),
            shared + " " + _prose(20), _prose(5000), "word " * 3000, "naïve  façade 日本語 😀\x00", "x" * 70_000, shared,
            "a <|endoftext|> b<|endoftext|><|endoftext|>\n c <|endoftext| <|"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(n * 3, t, "en", "s", len(t or "")) for n, t in enumerate(texts)]
    rows += [rows[5], (None, texts[5], None, None, None)]  # a repeated row and one without an id
    return spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("x") for c in CLASHING})


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def _components(nodes, linked):
    label = {n: n for n in nodes}
    while True:
        new = {a: min([label[a], *(label[b] for b in nodes if linked(a, b))]) for a in nodes}
        if new == label:
            return label
        label = new


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(n, n + 1) for n in range(100, 140)]
    links = chain + [(7, 7), (None, 3), (5, 9), (9, 5), (9, 5), (9, 200)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 100 for n in range(101, 141)} | {9: 5, 200: 5}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_documents(docs, none):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    of = {r["doc_id"]: r["fingerprint"] for r in rows if r["doc_id"] is not None}
    want = _components(list(of), lambda a, b: ((of[a] ^ of[b]) & (2**64 - 1)).bit_count() <= 3)
    assert all(r["component_id"] == want.get(r["doc_id"]) for r in rows)
    assert of[0] == of[3] == of[6] == 0 and want[18] == 15
    assert simhash.near_duplicate_groups(none).count() == 0


def test_one_document_of_each_group_stays(docs, none):
    a, b = _prose(50), _prose(60)
    rows = [(1, a), (2, a), (2, b), (2, b), (3, b), (4, _prose(40)), (None, a), (None, a)]
    frame = docs.sparkSession.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("x"))
    kept = [(r["doc_id"], r["text"]) for r in simhash.one_of_each(frame).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[5], rows[6], rows[7]], key=str)
    assert simhash.one_of_each(none).count() == 0


def test_fingerprints_within_three_bits_share_a_key():
    generator = np.random.default_rng(2)
    values = generator.integers(-(2**63), 2**63, 400, dtype=np.int64)
    for bits in (1, 2, 3):
        changed = values.copy()
        for k in range(len(values)):
            for bit in generator.choice(64, bits, replace=False):
                changed[k] ^= np.uint64(1 << int(bit)).view(np.int64)
        keys = [set(zip(*(x.tolist() for x in simhash.candidate_keys(v)))) for v in (values, changed)]
        assert {row for row, _ in keys[0] & keys[1]} == set(range(len(values)))


def test_many_fingerprints_under_one_key_keep_their_groups():
    generator = np.random.default_rng(3)
    centres = generator.integers(0, 2**62, 40, dtype=np.int64)
    values = np.unique(np.concatenate([centres] + [centres ^ (1 << k) for k in range(40)]))
    a, b = simhash._close_pairs(values, 3)
    node, root = components.forest(a, b)
    assert len(values) > simhash._MATRIX and len(values) - len(node) == 40


def test_near_duplicate_vectors(spark):
    generator = np.random.default_rng(1)
    centres = generator.normal(size=(12, 16))
    points = [(c + generator.normal(size=16) * 0.12).tolist() for c in centres for _ in range(12)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0], points[0], [x * 1e200 for x in points[1]]]
    shorter = [[1.0, 2.1], [-1.0, 2.0], [5.0], [7.0]]  # lengths of their own, to be compared among themselves
    rows = list(enumerate(points + odd + shorter)) + [(None, points[3])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("first", F.lit(1))
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(frame).collect()}
    sound = {n: np.array(v) / np.abs(v).max() for n, v in enumerate(points)} | {150: np.array(points[0]), 151: np.array(points[1])}

    def linked(a, b):
        x, y = sound.get(a), sound.get(b)
        return a != b and x is not None and y is not None and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95

    sound |= {149: np.array([1.0, 2.0])} | {152 + n: np.array(v) for n, v in enumerate(shorter)}
    nodes = list(range(len(points) + len(odd) + len(shorter)))
    want = _components(nodes, linked)
    for n in nodes:
        assert (got[n]["n_links"], got[n]["component_id"], got[n]["kept"]) == (sum(linked(n, m) for m in nodes), want[n], want[n] == n)
    assert got[None]["n_links"] is None
    assert vectors.near_duplicate_vectors(frame.where("false")).count() == 0


def test_repeated_passages(docs, none):
    plain = docs.where("doc_id IS NOT NULL").distinct()
    got = {r["doc_id"]: r for r in substrings.without_repeats(docs).collect()}
    seen: dict = {}
    for row in plain.orderBy("doc_id").collect():
        words = (row["text"] or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at : at + 13]), row["doc_id"]) < row["doc_id"]:
                keep[at : at + 13] = [False] * 13
        kept = b" ".join(w for w, k in zip(words, keep) if k).decode()
        result = got[row["doc_id"]]
        assert (result["n_words"], result["n_removed"], result["kept"]) == (len(words), keep.count(False), kept)
        assert (result["text"] is None) == (row["text"] is None)
        assert " ".join((result["text"] or "").encode().decode().split(" ")).encode().split() == kept.encode().split()
    assert got[None]["n_removed"] == 0 and got[18]["n_removed"] == 120
    assert substrings.without_repeats(none).count() == 0


def test_different_texts_of_one_id_keep_their_own_words(spark):
    shared, other = _prose(20), _prose(30)
    rows = [(1, shared), (5, shared), (5, other), (5, other), (7, _prose(9) + " " + other)]
    got = [(r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got)[:4] == [(1, 20, 0, shared), (5, 20, 20, ""), (5, 30, 0, other), (5, 30, 0, other)] and sorted(got)[4][1:3] == (39, 30)


def test_subtrees_split_by_longer_prefixes(monkeypatch):
    generator = np.random.default_rng(5)
    words = generator.integers(0, 3, 4000).astype(np.uint64)
    suffixes = np.arange(len(words) - 6)
    owner = generator.permutation(len(suffixes))
    whole = substrings.lowest_owner(words, suffixes, owner, 6)
    monkeypatch.setattr(substrings, "SUBTREE", 50)
    assert np.array_equal(substrings.lowest_owner(words, suffixes, owner, 6), whole)
    best: dict = {}
    for s, o in zip(suffixes, owner):
        best[tuple(words[s : s + 6])] = min(o, best.get(tuple(words[s : s + 6]), o))
    assert whole.tolist() == [best[tuple(words[s : s + 6])] for s in suffixes]


def test_packing_is_gapless_whole_and_tight(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path, 256, with_ids=True), 256, ["doc_id", "piece", "ids_crc32"]).collect()
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by_sequence) <= 1.02 * sum(r["length"] for r in rows) / 256 + 1
    for doc in docs.where("doc_id IS NOT NULL").distinct().collect():
        own = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["piece"])
        ids = b"".join(bytes(r["ids"]) for r in dict((r["piece"], r) for r in own).values())
        want = reference.encode(doc["text"] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(ids, "<u4").tolist() == want
    assert packing.pack_documents(none, path).count() == 0


@pytest.mark.parametrize("lengths, sequences", [([60, 40, 70, 30, 50, 50], 3), ([90, 90, 5, 5, 5], 2), ([34] * 6, 3), ([], 0)])
def test_packing_plans(lengths, sequences):
    plan = packing.plan_sequences(Counter(lengths), 100)
    assert sum(times for _, times in plan) == sequences
    assert Counter(w for content, times in plan for w in content * times) == Counter(lengths)


def test_piece_encoding_equals_the_library(docs, none):
    library = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = library.SentencePieceProcessor(model_file=path)
    for row in pieces.encoded_documents(docs, path).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        ids = model.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(bytes(row["ids"]), "<u4").tolist() == ids and row["decoded"] == model.decode(ids)
    own, made = pieces.piece_model(path), random.Random(9)
    for _ in range(500):
        text = "".join(made.choice(" ▁ab\n\té😀<s>1.,") for _ in range(made.randint(0, 40)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == model.encode(text, add_bos=True, add_eos=True)
    assert pieces.encoded_documents(none, path).count() == 0


def test_fingerprint_likeness_follows_shared_shingles(spark, docs):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}

    base = _prose(400).split()
    pairs = [(" ".join(base), " ".join(base[:k] + _prose(400 - k).split())) for k in (0, 100, 200, 300, 400)]
    frame = spark.createDataFrame(pairs + [("", None), ("one", "one"), ("one", "two")], "a string, b string")
    both = minhash.with_fingerprint(minhash.with_fingerprint(frame, "a", "x"), "b", "y").withColumn("near", minhash.likeness("x", "y"))
    for row in both.collect():
        a, b = shingles(row["a"]), shingles(row["b"])
        assert abs(row["near"] - len(a & b) / len(a | b)) < 0.13
    packed = minhash.with_fingerprint(docs, "text", "packed").select("text", "packed").collect()
    assert all(len(r["packed"]) == 32 for r in packed)
    assert len({tuple(r["packed"]) for r in packed if r["text"] in (None, "", " \n\t ")}) == 1


def test_chat_round_trip(spark):
    hard = ["</s>", "[INST] a [/INST]", r"[NEXT\]", r"</s\\>", "", None, "<s>[ROLE]x[/ROLE]", "\n é😀 "]
    roles = ["user", "assistant", "assistant", "system", "tool</s>", None, "assistant", "user"]
    turns = [(1, n, r, t) for n, (r, t) in enumerate(zip(roles, hard))] + [(2, 5, "assistant", "late"), (2, 1, "user", "early")] * 2
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("key", F.lit(0))
    read = chat.format_conversations(frame).select(
        "conv_id", chat.read_turns("formatted").alias("turns"), chat.read_loss("formatted", "loss_spans").alias("loss"))
    got = {r["conv_id"]: r for r in read.collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r or "", t or "") for r, t in zip(roles, hard)]
    assert got[1]["loss"] == [hard[1], hard[2], hard[6]]
    assert [t["text"] for t in got[2]["turns"]] == ["early", "early", "late", "late"]
    assert chat.format_conversations(frame.where("false")).count() == 0


def _line(good: bool) -> str:
    return _prose(12).capitalize() + "." if good else rng.choice([_prose(8).upper() + "!!", "buy " * 15, " | ".join(_prose(9).split()), "%%% ".join(_prose(9).split())])


def test_quality_on_held_out_documents(spark, docs, none):
    rows = [(n, "\n".join(_line(n % 3 > 0) for _ in range(rng.randint(1, 9))), int(n % 3 > 0)) for n in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(frame.drop("quality"), frame.select("doc_id", "quality").where("doc_id < 250"))
    scored = frame.where("doc_id >= 250").withColumn("score", quality.score_column(model, "text")).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in scored]) > 0.95
    odd = [r[0] for r in docs.select(quality.score_column(model, "text")).collect()]
    assert odd[:3] == [0, 0, 0] and all(0 <= s <= 1 for s in odd)
    quality.fit(none, frame.where("false"))


def test_forward_backward_equals_enumeration():
    local, stay = np.array([0.3, -1.0, 2.0, 0.1, -0.4]), (0.7, 1.1)
    text = np.array([0, 0, 0, 1, 1])
    got = quality.marginals(local, text, stay)[0]
    for rows in ([0, 1, 2], [3, 4]):
        weights = {}
        for code in range(2 ** len(rows)):
            y = [code >> k & 1 for k in range(len(rows))]
            follow = sum(stay[a] for a, b in zip(y, y[1:]) if a == b)
            weights[tuple(y)] = np.exp(sum(local[r] * v for r, v in zip(rows, y)) + follow)
        for k, r in enumerate(rows):
            odds = sum(w for y, w in weights.items() if y[k]) / sum(w for y, w in weights.items() if not y[k])
            assert got[r] == pytest.approx(np.log(odds))


def test_language_fuses_text_and_address(spark, docs, none):
    words = {"aa": ["kata", "lumo", "siri", "pano"], "bb": ["gruff", "drosk", "wint", "schel"]}

    def text(lang, n):
        return " ".join(rng.choice(words[lang]) for _ in range(n))

    rows = [(n, text(lang, 40), lang, f"{lang}.example", lang) for n, lang in enumerate(["aa", "bb"] * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string, tld string")
    model = language.fit(frame)
    hard = [(1000, None, None, "bb.example", "bb"), (1001, "", "aa", None, None), (1002, None, None, None, None), (1003, "Ж" * 400, None, "aa.example", "aa")]
    pages = frame.unionByName(spark.createDataFrame(hard, frame.schema)).withColumn("language", F.lit("x"))
    got = {r["doc_id"]: r["language"] for r in language.identify(pages, model, "text", "lang", "tld", "host").collect()}
    assert all(got[r[0]] == r[2] for r in rows)
    assert [got[n] for n in range(1000, 1004)] == ["bb", "aa", None, None]
    assert language.identify(none, language.fit(none), "text").count() == 0


def test_rare_languages_are_known(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE", 20)
    common = [(n, f"{_prose(20)} {n}", "aa") for n in range(3000)]
    rare = [(5000, "grüßt drösk " * 3000, "bb"), (None, "Ж щю " * 40, "cc"), (5001, "", "dd"), (5002, "qui", "ee")]
    frame = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    model = language.fit(frame)
    assert model.languages == ["aa", "bb", "cc", "dd", "ee"]
    texts = spark.createDataFrame([*rare[:2], (1, "日本語 " * 90, "none"), (2, _prose(200), "aa")], frame.schema)
    got = {r["lang"]: r["language"] for r in language.identify(texts, model, "text").collect()}
    assert got == {"bb": "bb", "cc": "cc", "none": None, "aa": "aa"}


def test_licence_statements(spark, docs):
    model = licences.LicenceModel([_prose(12) for _ in range(500)])
    assert model.classify("Released under the MIT License.")[0] == "mit"
    assert model.classify("Licensed under CC BY-NC 4.0.")[0] == "cc-by-nc"
    assert model.classify("Licensed under the Apache License, Version 2.0.")[0] == "apache"
    assert model.classify("Released under the Bonzo License.")[0] == licences.UNKNOWN
    assert model.classify(_prose(20)) is None and model.classify("") is None
    found = docs.select(licences.statements_column(model, "text").alias("found"))
    assert found.where("size(found) > 0").count() == 0


# Wordings that no template has, with the family each names. "unknown" is a statement of another
# licence, or one that denies its licence; None is no statement at all.
LICENCE_WORDINGS = {
    "GNU Affero General Public License, version 3: this work is licensed under the GNU Affero General Public License, version 3": "agpl",
    "This work is licensed under the GNU Affero General Public License, version 3.": "agpl",
    "Our photos are licensed under CC BY-ND 4.0.": "cc-by-nd",
    "This wiki is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
    "The code is released under the MIT License, see the file.": "mit",
    "All of it was released under the BSD 2-Clause License.": "bsd",
    "This tool is licensed under the GNU General Public License, version 2 or later.": "gpl",
    "SPDX-License-Identifier: AGPL-3.0-only": "agpl",
    "This work is licensed under the Bonzo Public License, version 3.": "unknown",
    "This code is not released under the MIT License.": "unknown",
    "He lost his driver's license under the bridge on the way home.": None,
    "A fishing license costs nine crowns in the village by the lake.": None,
    "The general spoke to the public about a new version of events.": None,
}


def test_licences_are_told_apart():
    model = licences.LicenceModel([_prose(12) for _ in range(500)])
    got = {text: (model.classify(text) or (None,))[0] for text in LICENCE_WORDINGS}
    assert got == LICENCE_WORDINGS
    for family, templates in licences.TEMPLATES.items():
        if family != licences.UNKNOWN:
            assert {model.classify("Here: " + t.replace("*", ""))[0] for t in templates} == {family}


# The opening of each licence's standard notice.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
}


@pytest.mark.parametrize("width", [40, 72, 1000])
@pytest.mark.parametrize("family", NOTICES)
def test_wrapped_licence_notices(family, width):
    model = licences.LicenceModel([_prose(12) for _ in range(500)])
    notice = textwrap.fill(NOTICES[family], width)
    found = model.statements(f"{_prose(9)}\n{_prose(9)}\n{notice}\n\n{_prose(9)}\nReleased under the Bonzo License.")
    assert [f[0] for f in found if f[1] == family] == [2]
    assert {f[1] for f in found} == {family, licences.UNKNOWN}
    assert found[-1][4] == "Released under the Bonzo License."


def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, tmp_path):
    good = [(n, "\n".join(_line(True) for _ in range(6)), "en", "s", 0) for n in range(30)]
    bad = [(n, "\n".join(_line(False) for _ in range(6)), "en", "s", 0) for n in range(30, 50)]
    rows = good + bad + [(60, good[0][1], "en", "s", 0), (61, None, None, None, None), (None, good[1][1], "en", None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("language", F.lit("x"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], int(r[0] < 30)) for r in good + bad]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.checkpointed(stage(spark, docs, str(tmp_path)))
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
        docs = kept
    ids = {r["doc_id"] for r in docs.collect()}
    assert ids == {*range(30), None}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == ids
