"""Samples of each class for an outside examiner to check its marking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook.functions.marks import percentage
from gradebook.operators.ranking import rank_rows
from gradebook.scheme import DEFAULT, Scheme

# A tenth of the class is checked, but at least so many students.
SHARE, LEAST = 10, 5


def band_label(total: str, scheme: Scheme = DEFAULT) -> Column:
    """Label of the grade band a total falls in; NULL for none."""
    pct = percentage(total, scheme)
    return F.coalesce(*(F.when((pct >= b.low) & (pct < b.high), F.lit(b.label)) for b in scheme.bands))


def moderation_sample(scores: DataFrame, seed: int, scheme: Scheme = DEFAULT) -> DataFrame:
    """A tenth of each class's members, at least five, spread over its grade bands.

    Each band gets its share of the places, rounded so that they add up; the bands that
    lose most by rounding down get the places left over. Within a band, members are put in
    an order made from the seed, the class and their admission number, and the first ones
    are drawn. So the sample does not depend on how rows are stored, and a class of any
    size is ordered by many tasks.
    """
    members = scores.select("t_id", "adm_no", "total_mark", band_label("total_mark", scheme).alias("band"))
    bands = members.groupBy("t_id", "band").agg(F.count(F.lit(1)).alias("b"))
    # A class has five bands at most, so these windows stay small.
    of_class = Window.partitionBy("t_id")
    size = F.sum("b").over(of_class)
    bands = bands.withColumn("m", size).withColumn(
        "n", F.least("m", F.greatest(F.lit(LEAST), F.ceil(F.col("m") / SHARE)))
    )
    bands = bands.withColumns({"whole": F.expr("n * b div m"), "rest": F.expr("n * b % m")})
    left_over = F.col("n") - F.sum("whole").over(of_class)
    turn = F.row_number().over(of_class.orderBy(F.desc("rest"), F.col("band")))
    places = bands.select(
        F.col("t_id").alias("_t_id"), F.col("band").alias("_band"),
        (F.col("whole") + (turn <= left_over).cast("long")).alias("places"),
    )
    drawn = members.withColumn("_draw", F.xxhash64(F.lit(seed), "t_id", "adm_no"))
    ranked = rank_rows(drawn, [F.col("_draw").asc(), F.col("adm_no").asc()], group=("t_id", "band"))
    same = ranked["t_id"].eqNullSafe(places["_t_id"]) & ranked["band"].eqNullSafe(places["_band"])
    return ranked.join(places, same).where("position <= places").select("t_id", "adm_no", "band", "total_mark")
