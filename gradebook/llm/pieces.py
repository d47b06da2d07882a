"""Encoding text with a SentencePiece BPE model, and decoding it again.

The ids are those of step-by-step merging, but no merge queue is kept. At each
place the longest vocabulary piece is tried first (found with an Aho-Corasick
automaton), then its shorter prefixes. A piece may follow another only if
merging the two pieces' characters anew yields exactly these two; a sequence in
which all neighbours are compatible is the one that merging the whole produces.
Places from which no compatible sequence reached the end are noted in a
bitfield and not tried again.

Pieces never continue over a word's end, so words are encoded one by one and
kept in a bounded memo.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from gradebook.llm.memo import Memo
from gradebook.llm.words import blocks

SPACE = "▁"
# Words and pairs of pieces a worker remembers.
MEMO_WORDS = 500_000
MEMO_PAIRS = 600_000
_LONG = 64
NEVER = float("-inf")
_LETTER, _MARKS = "[A-Za-zÀ-ÖØ-öø-ɏ]", ".,;:!?\n"
_RUN = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceModel:
    """A BPE model whose pieces have white space only at their start, with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.begin, self.end = model.bos_id(), model.eos_id()
        self._ids: dict[str, int] = {}
        self._score: dict[str, float] = {}
        self._bytes = [b""] * model.get_piece_size()
        self._fallback = [0] * 256
        self._longest = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._fallback[int(piece[3:5], 16)] = i
                self._bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError("a piece continues over a word's end")
                self._ids[piece], self._score[piece] = i, model.get_score(i)
                self._bytes[i] = piece.replace(SPACE, " ").encode()
                self._longest.add_word(piece, i)
        self._longest.make_automaton()
        # Where no piece holds both a letter and the mark beside it, they are encoded apart.
        beside = set("".join(re.findall(f"{_LETTER}[{_MARKS}]|[{_MARKS}]{_LETTER}", "\0".join(self._ids))))
        apart = "".join(c for c in _MARKS if c not in beside)
        self._border = re.compile(f"(?<={_LETTER})(?=[{apart}])|(?<=[{apart}])(?={_LETTER})") if apart else re.compile("(?!)")
        self._packed_id = {piece: np.array([i], dtype="<u4").tobytes() for piece, i in self._ids.items()}
        self._shorter = Memo(self._prefix, MEMO_PAIRS)
        self._fits = Memo(lambda pair: self.merged(pair[0] + pair[1]) == list(pair), MEMO_PAIRS)
        self._parts = Memo(lambda part: self._pack(self._split(part)), MEMO_WORDS)
        # Keys lack the one space mark that every word starts with.
        self._words = Memo(lambda word: self._packed(SPACE + word), MEMO_WORDS)

    def merged(self, text: str) -> list[str]:
        """Pieces by merging neighbours, best score first, leftmost among equals; for short texts."""
        parts = list(text)
        score = self._score.get
        pairs = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs:
            best = max(pairs)
            if best == NEVER:
                break
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def _prefix(self, piece: str) -> str:
        """The longest shorter piece that ``piece`` starts with, or nothing."""
        for size in range(len(piece) - 1, 0, -1):
            if piece[:size] in self._ids or size == 1:
                return piece[:size]
        return ""

    def _split(self, word: str) -> list[str]:
        """Pieces of one word by backtracking over compatible neighbours."""
        found: list[str] = []
        at, failed, size = 0, 0, len(word)
        known, shorter, fits, longest = self._ids, self._shorter, self._fits, self._longest.longest_prefix
        last = piece = ""
        while at < size:
            if not piece:
                # The automaton's path may end inside a piece; the longest whole piece is on it.
                # A character outside the vocabulary stands alone and merges with nothing.
                rest = word[at : at + _LONG]
                piece = rest[: longest(rest) or 1]
                if piece not in known and len(piece) > 1:
                    piece = shorter[piece]
            while piece and (failed and failed >> (at + len(piece)) & 1 or last and not fits[last, piece]):
                piece = shorter[piece]
            if piece:
                found.append(piece)
                at += len(piece)
                last, piece = piece, ""
            else:
                failed |= 1 << at
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found else ""
        return found

    def _pack(self, parts: list[str]) -> bytes:
        try:
            return b"".join(map(self._packed_id.__getitem__, parts))
        except KeyError:  # a character outside the vocabulary is spelt in bytes
            ids = (self._packed_id.get(p) or np.array([self._fallback[b] for b in p.encode()], dtype="<u4").tobytes() for p in parts)
            return b"".join(ids)

    def _packed(self, segment: str) -> bytes:
        """Ids of space marks and the word after them, as little-endian 32-bit integers."""
        first, *others = self._border.split(segment)
        if others:
            return self._words[first[1:]] + b"".join(map(self._parts.__getitem__, others))
        spaces = len(segment) - len(segment.lstrip(SPACE))
        if spaces == 1:
            return self._pack(self._split(segment))
        # Pieces of space marks alone merge after all others.
        parts = self._split(segment[spaces - 1 :]) if spaces < len(segment) else [SPACE]
        if parts[0] == SPACE:
            spaces, parts = spaces + 1, parts[1:]
        return self._pack(self._spaces(spaces - 1) + parts)

    def _spaces(self, count: int) -> list[str]:
        longest = max(len(p) for p in self._ids if not p.strip(SPACE))
        return [SPACE * longest] * (count // longest) + self.merged(SPACE * (count % longest))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` between the begin and end ids, as little-endian 32-bit integers."""
        edges = [np.array([i], dtype="<u4").tobytes() for i in (self.begin, self.end)]
        if not text:
            return b"".join(edges)
        marked = text.replace(" ", SPACE)
        words = marked.split(SPACE)
        if "" in words:
            words = [run[1:] for run in _RUN.findall(SPACE + marked)]
        return b"".join((edges[0], *map(self._words.__getitem__, words), edges[1]))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


@cache
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, loaded once in each Python process."""
    return PieceModel(path)


def encoded_documents(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (binary, little-endian 32-bit integers) and ``decoded``, their text.

    ``model`` is the path of a SentencePiece BPE model that every executor can read.
    Null texts count as empty and give the begin and end ids alone. Null keys and
    repeated rows are kept; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = piece_model(model)
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                ids = [m.encode(x or "") for x in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(ids)), pa.array(ids, pa.binary()), pa.array(map(m.decode, ids), pa.string())],
                    [key, "ids", "decoded"],
                )

    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids binary, decoded string")
