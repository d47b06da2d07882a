"""Masked copies hide every personal value and leave joins and reports as they were."""

from __future__ import annotations

import pytest

from gradebook.functions.codes import code
from gradebook.operators import masking, membership, reports
from gradebook.plans import ingest
from gradebook.sources.tables import read_tables

PERSONAL = {*masking.TEXTS, "p_id"}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_masked_database(spark, request, folder):
    db = read_tables(spark, request.getfixturevalue(folder))
    copy = masking.masked(db, "one")
    known = {}
    for name, df in db.tables().items():
        # Rows keep their order, as nothing is shuffled.
        for old, new in zip(df.collect(), copy.tables()[name].collect(), strict=True):
            for c in df.columns:
                if c == "dob":
                    assert new[c] == (old[c] and old[c].replace(month=1, day=1))
                elif c not in PERSONAL or old[c] is None or str(old[c]).strip() == "":
                    assert new[c] == old[c] or new[c] != new[c]
                else:
                    kind = masking.TEXTS[c][0] if c in masking.TEXTS else c
                    assert new[c] != old[c]
                    if kind in ("adm_no", "email", "p_id"):
                        assert known.setdefault((kind, str(old[c]).strip().upper()), new[c]) == new[c]
    assert len({(k[0], v) for k, v in known.items()}) == len(known)
    a, b = (reports.grade_bands(membership.class_scores(d)) for d in (db, copy))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_another_secret_gives_other_values(spark, sf0001, scratch):
    first, again, other = (ingest.masked_copy(spark, sf0001, s, scratch) for s in ("one", "one", "two"))
    assert first.exceptAll(again).isEmpty()
    codes = [df.where("adm_no > ' '").select(code("adm_no")).distinct() for df in (first, other)]
    assert codes[0].intersect(codes[1]).isEmpty() and first.count() == other.count()
    with pytest.raises(ValueError):
        masking.masked(read_tables(spark, sf0001), "")
