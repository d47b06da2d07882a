"""Approximate summaries stay within their stated bounds; the risk model is useful."""

from __future__ import annotations

import math

import pandas as pd

from gradebook.operators import estimates, membership, prediction
from gradebook.sources.tables import read_changes, read_tables


def test_class_quantiles_within_rank_error(spark, sf001):
    scores = membership.class_scores(read_tables(spark, sf001))
    got = estimates.approx_class_quantiles(scores).toPandas().set_index("t_id")
    totals = scores.where("total_mark IS NOT NULL").select("t_id", "total_mark").toPandas()
    for t_id, grp in totals.groupby("t_id"):
        v = sorted(grp["total_mark"])
        n = len(v)
        row = got.loc[t_id]
        assert row["n_totals"] == n
        for q, col in ((0.5, "median_total"), (0.9, "p90_total")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [r + 1 for r, x in enumerate(v) if x == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_subject_reach_within_five_percent(spark, sf001):
    cm = read_tables(spark, sf001).component_marks
    got = estimates.subject_reach_estimate(cm).toPandas().set_index("subject_code")
    exact = (
        cm.selectExpr("upper(trim(adm_no)) AS a", "upper(trim(subject_code)) AS s")
        .where("s IS NOT NULL").distinct().groupBy("s").count().toPandas().set_index("s")
    )
    assert set(got.index) == set(exact.index)
    for s, row in exact.iterrows():
        est, n = got.loc[s, "est_students"], row["count"]
        assert est >= 1 and abs(est - n) <= max(0.05 * n, 2)


def test_frequent_targets_are_exact(spark, sf001):
    edits = read_changes(spark, sf001, "mark_edits")
    got = {(r[0], r[1]): r[2] for r in estimates.frequent_edit_targets(edits).collect()}
    df = edits.dropDuplicates(["seq"]).toPandas()
    df["a"] = df["adm_no"].str.strip().str.upper()
    df["s"] = df["sub_code"].str.strip().str.upper()
    counts = df.dropna(subset=["a", "s"]).groupby(["a", "s"]).size()
    want = {k: int(v) for k, v in counts.items() if v >= 10}
    assert got == want


def _auc(labels, scores):
    ranked = pd.Series(scores).rank()
    pos = [r for r, y in zip(ranked, labels) if y == 1]
    n_pos, n_neg = len(pos), len(labels) - len(pos)
    return (sum(pos) - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_risk_model_quality_on_held_out_rows(spark, sf001, scratch):
    db = read_tables(spark, sf001)
    model, scored = prediction.at_risk_prediction(db.component_marks, db.total_marks)
    labelled = prediction.labelled_marks(db.component_marks, db.total_marks)
    held = labelled.where(prediction.held_out(labelled)).select("adm_no", "subject_code", "label")
    joined = scored.join(held, ["adm_no", "subject_code"]).toPandas()
    assert len(joined) == held.count() == scored.count()
    assert joined["fail_probability"].between(0, 1).all()
    assert _auc(list(joined["label"]), list(joined["fail_probability"])) >= 0.80
    assert abs(joined["fail_probability"].mean() - joined["label"].mean()) <= 0.05
    model.save(f"{scratch}/model")
    again = prediction.RiskModel.load(f"{scratch}/model").score(
        labelled.where(prediction.held_out(labelled))
    )
    assert again.count() == scored.count()


def test_marks_and_totals_are_joined_once(spark, sf0001):
    db = read_tables(spark, sf0001)
    _, scored = prediction.at_risk_prediction(db.component_marks, db.total_marks)
    assert "Join" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() > 0
