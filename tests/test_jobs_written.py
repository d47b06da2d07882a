"""Jobs that write: the report bundle and the normalised snapshot."""

from __future__ import annotations

from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.functions.codes import code
from gradebook.plans import admin, bundle, ingest
from gradebook.sources import sinks
from gradebook.sources.tables import read_tables

REPORTS = ("grade_bands", "mark_distribution", "top_performers", "weak_students",
           "series_averages", "pass_fail")


def test_bundle_writes_every_report_and_rerun_supersedes(spark, sf0001, scratch):
    first = bundle.class_report_bundle(spark, sf0001, target=scratch)
    run1 = sinks.latest_run(spark, scratch)
    for name in REPORTS:
        assert spark.read.parquet(f"{run1}/{name}.parquet").count() > 0
    bundle.class_report_bundle(spark, sf0001, target=scratch)
    run2 = sinks.latest_run(spark, scratch)
    assert run2 != run1 and run2 > run1
    again = bundle.latest_bundle(spark, scratch, "class_summary")
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_ingest_normalises_codes_and_keeps_everything_else(spark, odd, scratch):
    counts = {r["table_name"]: r["row_count"]
              for r in ingest.snapshot_ingest(spark, odd, target=scratch).collect()}
    run = sinks.latest_run(spark, scratch)
    source = read_tables(spark, odd)
    for name, schema in schemas.DATABASE.items():
        written = spark.read.parquet(f"{run}/{name}.parquet")
        assert written.schema == source.tables()[name].schema
        assert counts[name] == source.tables()[name].count()
        expected = source.tables()[name].select(*[
            code(f.name).alias(f.name) if f.name in schemas.CODE_COLUMNS else F.col(f.name)
            for f in schema.fields
        ])
        assert written.exceptAll(expected).count() == 0
        assert expected.exceptAll(written).count() == 0


def test_mark_sheets_are_written_once_per_class_and_not_read_back(spark, sf0001, scratch):
    rows = admin.mark_sheet_export(spark, sf0001, target=scratch)
    assert not [file for file in rows.inputFiles() if file.endswith(".csv")]
    sheets = sinks.read_text(
        spark, f"{sinks.latest_run(spark, scratch)}/sheets", "position INT, adm_no STRING, name STRING, total_display STRING, t_id BIGINT"
    )
    assert len(sheets.inputFiles()) == rows.select("t_id").distinct().count()
    back = sheets.select(*rows.columns)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
