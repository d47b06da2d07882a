"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from gradebook import __main__ as cli
from gradebook.sources import sinks


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("grade_bands", "mark_edit_batch", "replay_change_history", "class_report_bundle"):
        assert name in out


def test_writes_a_result_as_csv(spark, sf0001, scratch):
    assert cli.main(["shared_class_groups", sf0001, f"{scratch}/out", "--format", "csv"]) == 0
    back = sinks.read_text(spark, f"{scratch}/out",
                           "subject_code STRING, branch_id STRING, sem_number STRING, "
                           "t_ids STRING, n_members STRING")
    assert back.count() > 0 and all(r["t_ids"].startswith("[") for r in back.collect())
