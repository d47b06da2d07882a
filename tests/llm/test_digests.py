"""SimHash fingerprints and conversation digests, each against a plain computation."""

from __future__ import annotations

import hashlib
import re

import xxhash

from gradebook.llm import chat, simhash


def _fingerprint(text: str | None) -> str:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return "0" * 16
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"


def test_simhash_fingerprints(spark):
    texts = [None, "", " \t\n", "One", "one two", "One TWO three", "a b c d", "ÄRGER Äpfel ärger x y", "x " * 5000,
             "to be or not to be or not to be", "line one\r\nline two\x0bline\x0cthree", "word joined 字 🙂 end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = simhash.near_duplicate_groups(docs).select("doc_id", simhash.hex_fingerprint("fingerprint").alias("f"))
    assert {r["doc_id"]: r["f"] for r in groups.collect()} == {k: _fingerprint(t) for k, t in enumerate(texts)}


def test_conversation_digests(spark):
    # Made-up conversations; some texts imitate the template's own control strings.
    talks = {
        1: [("user", "Hello"), ("assistant", "Hi\nthere 🙂")],
        2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("user", "<s>"), ("assistant", "\\")],
        3: [("user", None), ("assistant", "")],
        4: [("user", "No answer")],
    }
    rows = [(c, n, role, text) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    assert got.keys() == talks.keys()
    for c, turns in talks.items():
        told = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (told, loss)]
        assert [got[c]["n_turns"], got[c]["loss_chars"]] == [len(turns), len(loss)]
        assert [got[c]["turns_sha256"], got[c]["loss_sha256"]] == digests
        assert got[c]["formatted_chars"] > len(loss)
