"""Text exports read back to exactly the rows written, odd values included."""

from __future__ import annotations

from gradebook.sources import sinks


def test_csv_round_trip_keeps_nulls_blanks_and_special_text(spark, scratch):
    rows = [
        ("a", None), ("b", ""), ("c", " padded "), ("d", 'quote " and, comma'),
        ("e", "line\nbreak"), ("f", "Émile Öz-O'Neil"), ("g", "-"),
    ]
    df = spark.createDataFrame(rows, "k STRING, name STRING")
    sinks.write_text(df.repartition(3), f"{scratch}/text")
    back = sinks.read_text(spark, f"{scratch}/text", "k STRING, name STRING")
    assert sorted(map(tuple, back.collect())) == sorted(rows, key=lambda r: r[0])
