"""Positions in a sort order without sending a whole group to one task.

``row_number()`` over a window puts every row of a partition key into one
task, and a window with no partition key puts the whole table there. A
directory ranked by name, or a very large class ranked by total, would then
be sorted by a single core. :func:`rank_rows` instead range-partitions the
rows on ``(group, order)`` so that a large group is spread over many tasks,
numbers rows inside each sorted partition, and adds the row counts of the
same group in the earlier partitions. The per-partition counts form a table
of at most (groups + partitions) rows.

Range bounds are sampled from the input, whose row order after a shuffle
is not fixed, so the numbered rows are checkpointed once and both the
counts and the final join read that stored copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook.sources.sinks import checkpointed

_PART = "_rank_part"
_IDX = "_rank_idx"


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``group`` in ``order``.

    ``order`` must be a total order inside each group (end it with a key), so
    positions have no ties or gaps and do not depend on the physical layout.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    numbered = checkpointed(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        # Consecutive within a partition, in sorted order; the partition index
        # sits in the upper bits, so subtracting it leaves the row's index.
        .withColumn(
            _IDX,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
    )
    g = list(group)
    spans = numbered.groupBy(_PART, *g).agg(
        F.min(_IDX).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*g).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        _PART, *g, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    offsets = offsets.select(
        F.col(_PART).alias("_o_part"),
        *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(g)],
        "_first",
        "_offset",
    )
    if not g:
        # One row per partition: bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    cond = numbered[_PART] == offsets["_o_part"]
    for i, c in enumerate(g):
        cond = cond & numbered[c].eqNullSafe(offsets[f"_o_{i}"])
    joined = numbered.join(offsets, cond, "inner").drop(
        "_o_part", *[f"_o_{i}" for i in range(len(g))]
    )
    return joined.withColumn(
        name, (F.col(_IDX) - F.col("_first") + F.col("_offset") + 1).cast("int")
    ).drop(_PART, _IDX, "_first", "_offset")
