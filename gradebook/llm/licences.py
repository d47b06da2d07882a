"""Licence statements in documents, found by a trained paragraph classifier.

Each line, and each run of neighbouring lines of a paragraph that could hold a wrapped
statement, is classified by its words and word pairs with sparse multinomial logistic
regression. Besides the licence families there is a class for
ordinary text and one for licence statements of no known family. The classifier's
confidence is calibrated on held-out variants of the templates. A family is confirmed if
the lines have most words of one of its templates close together and in order, the
licence's name among them, and no word that makes it another licence or denies it. An
unsure or unconfirmed family counts as unknown if the lines are worded as a statement,
and as ordinary text if not, such as talk of a driver's licence. Of runs that overlap,
the best confirmed one counts.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.llm.samples import sampled

# Documents whose paragraphs stand for ordinary text when the model is fitted, at most.
SAMPLE = 1_000
ORDINARY, UNKNOWN = "none", "unknown"
# Share of a template's words that must follow in order, and least calibrated probability.
CONFIRMED, SURE = 0.75, 0.5
_VARIANTS = 60
# Runs of lines grow until they have so many words, more than any template.
_SPAN = 40
_WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)?")

# Matched parts of a template may be so many words apart; names and dates stand in between.
_GAP = 6
# Words that make a licence another one where its template lacks them.
_CHANGING = set("affero lesser noncommercial non nc sharealike alike sa noderivatives noderivs derivatives nd".split())
_DENYING = set("not no never neither nor isn wasn aren cannot".split())

# How documents state each family's licences. Words between asterisks name the licence and must be there.
TEMPLATES = {
    "apache": [
        "Licensed under the *Apache* License, Version 2.0.",
        "Licensed under the *Apache* License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: *Apache*-2.0",
    ],
    "mit": [
        "Released under the *MIT* License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: *MIT*",
    ],
    "bsd": [
        "Released under the *BSD* 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: *BSD*-3-Clause",
    ],
    "isc": [
        "Released under the *ISC* License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: *ISC*",
    ],
    "gpl": [
        "This work is licensed under the GNU *General Public* License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU *General Public* License",
        "Released under the *GPL*.",
        "SPDX-License-Identifier: *GPL*-3.0",
    ],
    "agpl": [
        "This work is licensed under the GNU *Affero General Public* License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU *Affero General Public* License",
        "Released under the *AGPL*.",
        "SPDX-License-Identifier: *AGPL*-3.0",
    ],
    "lgpl": [
        "This library is licensed under the GNU *Lesser General Public* License, version 2.1.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU *Lesser General Public* License",
        "Released under the *LGPL*.",
        "SPDX-License-Identifier: *LGPL*-2.1",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. 2.0.",
        "Licensed under the *Mozilla* Public License, version 2.0.",
        "SPDX-License-Identifier: *MPL*-2.0",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the *Eclipse* Public License 2.0",
        "Licensed under the *Eclipse* Public License, version 2.0.",
        "SPDX-License-Identifier: *EPL*-2.0",
    ],
    "boost": ["Distributed under the *Boost* Software License, Version 1.0.", "SPDX-License-Identifier: *BSL*-1.0"],
    "public-domain": [
        "Released into the *public domain* under CC0 1.0.",
        "This is free and unencumbered software released into the *public domain*.",
        "SPDX-License-Identifier: *CC0*-1.0",
    ],
    **{
        f"cc-{short.lower()}": [
            f"Licensed under *CC {short}* 4.0.", f"SPDX-License-Identifier: *CC-{short}*-4.0",
            f"This work is licensed under a *Creative Commons {name}* 4.0 International License.",
        ]
        for short, name in {
            "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
    # Statements of no family: what is left when a licence's name is none of the above.
    UNKNOWN: [
        "Licensed under the {name} License, version {number}.", "Released under the {name} License.",
        "This work is licensed under the {name} {name} License.", "SPDX-License-Identifier: {name}-{number}",
        "All rights reserved. This work may be used under the terms of the {name} agreement.",
    ],
}


def _tokens(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _grams(words: list[str]) -> list[str]:
    return [*words, *map(" ".join, zip(words, words[1:]))]


def _variants(template: str, rng: random.Random, count: int) -> list[list[str]]:
    """Words of the template, some lost, some added around it; placeholders get made-up names."""
    out = []
    for _ in range(count):
        def name(_: re.Match) -> str:
            return "".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(rng.randint(2, 4)))

        words = _tokens(re.sub(r"\{name\}", name, template).replace("{number}", str(rng.randint(1, 9))))
        words = [w for w in words if rng.random() > 0.05] or words
        out.append([*(name(None) for _ in range(rng.choice((0, 0, 2)))), *words, *(name(None) for _ in range(rng.choice((0, 0, 3))))])
    return out


class LicenceModel:
    """Sparse logistic regression over word n-grams, with calibrated probabilities."""

    def __init__(self, ordinary: list[str], seed: int = 3):
        rng = random.Random(seed)
        self.classes = [ORDINARY, *TEMPLATES]
        rows = [(0, _tokens(p)) for p in ordinary if p.strip()]
        usual = Counter(w for _, words in rows for w in set(_grams(words)))
        rows += [
            (self.classes.index(family), words)
            for family, templates in TEMPLATES.items() for t in templates for words in _variants(t, rng, _VARIANTS)
        ]
        # Words of the templates; those that ordinary text has as well tell nothing.
        counts = Counter(g for label, words in rows if label for g in set(_grams(words)))
        limit = max(2, len(ordinary) // 500)
        kept = sorted(g for g, n in counts.items() if n >= _VARIANTS // 4 and usual[g] <= limit)
        self._column = {g: k + 1 for k, g in enumerate(kept)}  # column 0 is the constant
        self._words = {w for g in kept for w in g.split()}
        x = np.stack([self._vector(words) for _, words in rows])
        y = np.array([label for label, _ in rows])
        held_out = np.arange(len(y)) % 5 == 0
        self._weights = self._fitted(x[~held_out], y[~held_out], len(self.classes))
        scores, labels = x[held_out] @ self._weights, y[held_out]
        # One temperature for all classes: the one under which held-out labels are likeliest.
        losses = {t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)}
        self._temperature = min(losses, key=losses.get)
        self._templates = {
            family: [(_tokens(re.sub(r"\{\w+\}", " ", t)), set(_tokens(" ".join(re.findall(r"\*(.+?)\*", t))))) for t in texts]
            for family, texts in TEMPLATES.items()
        }

    def _vector(self, words: list[str]) -> np.ndarray:
        x = np.zeros(len(self._column) + 1)
        x[0] = 1
        x[[self._column[g] for g in _grams(words) if g in self._column]] = 1
        return x

    @staticmethod
    def _fitted(x: np.ndarray, y: np.ndarray, classes: int) -> np.ndarray:
        """Proximal gradient steps; the L1 penalty keeps the weights sparse."""
        weights = np.zeros((x.shape[1], classes))
        wanted = np.eye(classes)[y]
        balance = (1 / np.maximum(wanted.sum(axis=0), 1))[y][:, None] / classes
        rate = 4 / (balance * (x**2).sum(axis=1, keepdims=True)).sum()
        for _ in range(400):
            weights += rate * 10 * x.T @ (balance * (wanted - _softmax(x @ weights)))
            weights[1:] = np.sign(weights[1:]) * np.maximum(np.abs(weights[1:]) - rate * 1e-4, 0)
        return weights

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, its probability and template agreement; None for ordinary text."""
        return self._classified(_tokens(paragraph))

    def _classified(self, words: list[str]) -> tuple[str, float, float] | None:
        if self._words.isdisjoint(words):
            return None
        chances = _softmax(self._vector(words)[None, :] @ self._weights / self._temperature)[0]
        if int(np.argmax(chances)) == 0:
            return None
        best = int(np.argmax(chances[1:])) + 1
        family, chance = self.classes[best], float(chances[best])
        agreement, confirmed = max(self._compared(words, *t) for t in self._templates[family])
        if family != UNKNOWN and confirmed and chance >= SURE:
            return family, chance, agreement
        worded = max(self._compared(words, *t)[0] for t in self._templates[UNKNOWN])
        return (UNKNOWN, chance, agreement) if max(worded, agreement) >= CONFIRMED else None

    def statements(self, text: str) -> list[tuple[int, str, float, float, str]]:
        """First line, family, probability, agreement and wording of each statement, in order."""
        lines = text.split("\n")
        words = [_tokens(line) for line in lines]
        found = [(n, n + 1, result) for n, w in enumerate(words) if (result := self._classified(w))]
        # A statement starts and ends in lines with words that tell, alone or with the next line's first.
        tells = [any(g in self._column for g in _grams(w + after[:1])) for w, after in zip(words, [*words[1:], []])]
        alone = {n for n, _, _ in found}
        for start in range(len(lines)):
            if not (tells[start] and words[start]):
                continue
            run, end = words[start], start + 1
            while end < len(lines) and words[end] and len(run) < _SPAN:
                run, end = run + words[end], end + 1
                if (tells[end - 1] or tells[end - 2]) and (result := self._classified(run)):
                    if result[0] != UNKNOWN or result[1] >= SURE and alone.isdisjoint(range(start, end)):
                        found.append((start, end, result))
        # Confirmed families first, then what agrees best in the fewest lines.
        found.sort(key=lambda f: (f[2][0] == UNKNOWN, -f[2][2] * (f[2][0] != UNKNOWN), f[1] - f[0], f[0]))
        taken: set[int] = set()
        out = []
        for start, end, result in found:
            if taken.isdisjoint(range(start, end)):
                taken.update(range(start, end))
                out.append((start, *result, "\n".join(lines[start:end])))
        return sorted(out)

    @staticmethod
    def _compared(words: list[str], template: list[str], names: set[str]) -> tuple[float, bool]:
        """Share of the template's words found together and in order, and whether they confirm its licence."""
        parts = [m for m in SequenceMatcher(None, words, template, autojunk=False).get_matching_blocks() if m.size]
        if not parts:
            return 0.0, False
        first = last = max(range(len(parts)), key=lambda k: parts[k].size)
        while first and parts[first].a - parts[first - 1].a - parts[first - 1].size <= _GAP:
            first -= 1
        while last + 1 < len(parts) and parts[last + 1].a - parts[last].a - parts[last].size <= _GAP:
            last += 1
        parts = parts[first : last + 1]
        share = sum(m.size for m in parts) / len(template)
        start, end = parts[0].a, parts[-1].a + parts[-1].size
        found = {w for m in parts for w in words[m.a : m.a + m.size]}
        matched = {k for m in parts for k in range(m.a, m.a + m.size)}
        others = [words[k] for k in range(max(start - 2, 0), end) if k not in matched]
        changed = not _CHANGING.isdisjoint({*others, *words[end : end + 3]} - set(template))
        return share, share >= CONFIRMED and names <= found and not changed and _DENYING.isdisjoint(others)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> LicenceModel:
    """Fit on the templates and on ordinary paragraphs of a bounded sample of documents.

    Paragraphs that name a licence are left out of the ordinary ones.
    """
    short = docs.where(F.length(text) <= 20_000)
    rows = sampled(short.select(key, text), short.select(key), key, SAMPLE).select(text).toArrow()
    lines = [line for t in rows[text].to_pylist() for line in t.split("\n")]
    return LicenceModel([line for line in lines if not re.search(r"(?i)licen[sc]e|copyright", line)])


def statements_column(model: LicenceModel, text: str) -> Column:
    """Column of a text's licence statements; an empty list for texts without any, null and empty ones."""
    kind = "array<struct<line: int, family: string, probability: double, agreement: double, paragraph: string>>"

    @F.arrow_udf(kind)
    def statements(texts: pa.Array) -> pa.Array:
        out = []
        names = ("line", "family", "probability", "agreement", "paragraph")
        for value in texts.to_pylist():
            out.append([dict(zip(names, found)) for found in model.statements(value or "")])
        fields = [("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("agreement", pa.float64()), ("paragraph", pa.string())]
        return pa.array(out, pa.list_(pa.struct(fields)))

    return statements(F.col(text))
