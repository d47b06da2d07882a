"""Samples for outside examiners: sizes, shares of the bands, repeatability, and repair posts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from gradebook.operators import lost_marks, moderation
from gradebook.plans import reports
from gradebook.scheme import DEFAULT


def _band(total):
    return next((b.label for b in DEFAULT.bands if total is not None and b.low <= total * 2.5 < b.high), None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_band_gets_its_share(spark, request, folder):
    scores = reports.class_scores(spark, request.getfixturevalue(folder))
    members, drawn = defaultdict(list), defaultdict(list)
    for r in scores.collect():
        members[r["t_id"]].append((r["adm_no"], _band(r["total_mark"]), r["total_mark"]))
    for r in moderation.moderation_sample(scores, seed=1).collect():
        drawn[r["t_id"]].append((r["adm_no"], r["band"], r["total_mark"]))
    assert set(members) == set(drawn)
    for t_id, everyone in members.items():
        m, sample = len(everyone), drawn[t_id]
        n = min(m, max(5, math.ceil(m / 10)))
        assert len(sample) == len({s[0] for s in sample}) == n and set(sample) <= set(everyone)
        got = Counter(band for _, band, _ in sample)
        for band, b in Counter(band for _, band, _ in everyone).items():
            assert n * b // m <= got[band] <= -(-n * b // m)


def test_the_seed_alone_decides(spark):
    # Made-up class of 400 with two bands and some missing totals.
    rows = [(1, f"S{k:03d}", None if k % 7 == 0 else float(k % 40)) for k in range(400)]
    draw = lambda data, seed: {r["adm_no"] for r in moderation.moderation_sample(
        spark.createDataFrame(data, "t_id long, adm_no string, total_mark double"), seed).collect()}
    assert draw(rows, 1) == draw(rows[::-1], 1) != draw(rows, 2)
    times = Counter(s for seed in range(12) for s in draw(rows, seed))
    assert sum(times.values()) == 480 and len(times) > 240 and max(times.values()) < 8
