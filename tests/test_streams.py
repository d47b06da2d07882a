"""Streams resume after a stop, apply each post once in effect, and end at the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.plans import sql
from gradebook.sources.tables import read_changes, read_tables
from gradebook.streaming import daily_volume, mark_stream
from tests.oracle import assert_same, duckdb_result, rows


def _split_copy(spark, source, scratch):
    """Copy the tables to a scratch folder with mark_edits in two halves by seq."""
    db = read_tables(spark, source)
    for name, df in db.tables().items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    edits = read_changes(spark, source, "mark_edits")
    cut = edits.agg(F.percentile_approx("seq", 0.5)).first()[0]
    return edits, cut


def _append_in_seq_order(edits, path, pieces):
    """Append posts as ``pieces`` files in arrival (seq) order, one write per file."""
    bounds = edits.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // pieces + 1
    for i in range(pieces):
        part = edits.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(path)


@pytest.fixture()
def halves(spark, sf0001, scratch):
    edits, cut = _split_copy(spark, sf0001, scratch)
    _append_in_seq_order(edits.where(F.col("seq") < cut), f"{scratch}/mark_edits.parquet", 3)
    return scratch, edits, cut


def test_replayed_batch_changes_nothing(spark, sf0001, halves):
    scratch, edits, cut = halves
    home = f"{scratch}/stream-home"
    mark_stream.run_mark_stream(spark, scratch, home)
    before = mark_stream.current_marks(spark, home).collect()
    # Re-deliver the first half as if the last batch ran again after a crash.
    sink = mark_stream.MarkEditSink(read_tables(spark, scratch), home, summaries=False)
    sink(spark.read.schema(schemas.MARK_EDITS).parquet(f"{scratch}/mark_edits.parquet"), 0)
    after = mark_stream.current_marks(spark, home).collect()
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)


def test_daily_volume_resumes_without_dropping_late_posts(spark, sf0001, halves):
    scratch, edits, cut = halves
    home = f"{scratch}/volume-home"
    daily_volume.run_daily_volume(spark, scratch, home, max_files_per_trigger=1)
    _append_in_seq_order(edits.where(F.col("seq") >= cut), f"{scratch}/mark_edits.parquet", 2)
    daily_volume.run_daily_volume(spark, scratch, home)
    got = daily_volume.current_counts(spark, home)
    assert_same(got, sf0001, sql.load("daily_entry_volume"))


def test_live_summary_matches_bundle_over_updated_marks(spark, sf0001, halves):
    scratch, edits, cut = halves
    home = f"{scratch}/live-home"
    mark_stream.run_mark_stream(spark, scratch, home, summaries=True, max_files_per_trigger=2)
    _append_in_seq_order(edits.where(F.col("seq") >= cut), f"{scratch}/mark_edits.parquet", 2)
    mark_stream.run_mark_stream(spark, scratch, home, summaries=True)
    got = mark_stream.published_summaries(spark, home)
    want = duckdb_result(sf0001, sql.load("live_class_summary"))
    cols = list(want.columns)
    assert rows(got.toPandas(), cols) == rows(want, cols)


def test_daily_volume_counts_posts_in_any_order(spark, sf0001, scratch):
    """Newest posts first, one file per micro-batch, with a stop in between."""
    edits = read_changes(spark, sf0001, "mark_edits")
    path, home = f"{scratch}/mark_edits.parquet", f"{scratch}/volume-home"
    first, second = edits.agg(F.percentile_approx("seq", [0.33, 0.66])).first()[0]
    edits.where(F.col("seq") >= second).coalesce(1).write.mode("append").parquet(path)
    daily_volume.run_daily_volume(spark, scratch, home, max_files_per_trigger=1)
    closed = {tuple(r) for r in daily_volume.closed_counts(spark, home).collect()}
    edits.where((F.col("seq") >= first) & (F.col("seq") < second)).coalesce(1).write.mode("append").parquet(path)
    edits.where(F.col("seq") < first).coalesce(1).write.mode("append").parquet(path)
    daily_volume.run_daily_volume(spark, scratch, home, max_files_per_trigger=1)
    assert_same(daily_volume.current_counts(spark, home), sf0001, sql.load("daily_entry_volume"))
    later = daily_volume.closed_counts(spark, home)
    assert closed and closed <= {tuple(r) for r in later.collect()}
    assert later.count() == later.select("subject_code", "day").distinct().count()


def test_damaged_log_is_an_error_and_a_missing_one_is_not(spark, scratch):
    assert mark_stream.winners(spark, scratch).count() == 0
    folder = f"{scratch}/winners/batch=0/attempt-x"
    os.makedirs(folder)
    with open(f"{folder}/part-0.parquet", "wb") as file:
        file.write(b"not a Parquet file")
    with pytest.raises(Exception):
        mark_stream.winners(spark, scratch).collect()


def test_a_new_copy_computes_each_row_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        computed.add(1)
        return text

    rows = spark.range(100).select(counted(F.concat(F.lit("A"), "id")).alias("adm"), F.lit("CS1").alias("subject"), F.lit(3).alias("part"))
    mark_stream._write_copy(spark, rows, scratch, last_batch=-1)
    assert computed.value == 100
    assert mark_stream._latest_copy(spark, scratch)[0].count() == 100
