"""Quantile cut points: exact (distributed rank selection) and approximate (sketch).

Exact cut point for probability p over n values: the value at 1-based position
ceil(p * n) in ascending order. Spark's ``percentile_disc`` would gather every
distinct value of the population in one task, so exact selection here is done
by ranks instead:

1. collapse equal values into (value, count) with partial aggregation, so a
   value shared by a third of all rows is a single row;
2. range-partition those distinct values into a fixed number of partitions;
3. sum the counts per partition (a table with one row per partition) and turn
   it into running offsets;
4. inside each partition, a running sum over the sorted values plus the
   partition's offset gives every value's last position; the cut for p is the
   value whose position range covers ceil(p * n).

No task ever holds more than one range partition, and only the partition
offsets (bounded by the partition count) and the answer rows are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.session import reliable_checkpoint


def exact_cut_points(df: DataFrame, value_col: str, probs: Sequence[float],
                     group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Exact cut points per group: columns ``*group_cols, percentile, cut_point``.

    Null values are not part of the population. Groups with no values give no
    rows; callers decide the default.
    """
    spark = df.sparkSession
    g = list(group_cols)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.where(F.col(value_col).isNotNull())
               .groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_cnt")))
    # Written once: a second range partitioning could put the borders elsewhere.
    ranged = reliable_checkpoint(
        counted.repartitionByRange(parts, *[F.col(c) for c in g], F.col(value_col))
        .withColumn("_part", F.spark_partition_id()), "ranks")
    # Per (group, partition) totals: at most groups x partitions rows.
    sizes = ranged.groupBy(*g, "_part").agg(F.sum("_cnt").alias("_psize"))
    gw = Window.partitionBy(*g).orderBy("_part")
    offsets = sizes.select(
        *g, "_part",
        (F.sum("_psize").over(gw.rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_psize").over(Window.partitionBy(*g)).alias("_n"))
    offsets = offsets.withColumn("_offset", F.coalesce(F.col("_offset"), F.lit(0)))
    pw = Window.partitionBy(*g, "_part").orderBy(value_col)
    positioned = (ranged.join(F.broadcast(offsets), [*g, "_part"])
                  .withColumn("_last", F.col("_offset") + F.sum("_cnt").over(
                      pw.rowsBetween(Window.unboundedPreceding, 0))))
    # ceil(p * n) with p * n taken exactly: p is a decimal fraction, so round
    # p * n to 9 places before the ceiling to undo binary error (0.6 * 5 = 3).
    def position(p):
        return F.greatest(F.ceil(F.round(p * F.col("_n"), 9)), F.lit(1))

    covered = F.filter(F.array(*[F.lit(float(p)) for p in probs]),
                       lambda p: (position(p) > F.col("_last") - F.col("_cnt"))
                       & (position(p) <= F.col("_last")))
    return positioned.select(*g, F.explode(covered).alias("percentile"),
                             F.col(value_col).cast("double").alias("cut_point"))


def approx_cut_points(df: DataFrame, value_col: str, probs: Sequence[float],
                      accuracy: int = 100) -> DataFrame:
    """Cut points from Spark's Greenwald-Khanna sketch: rank error at most n / accuracy.

    Each task keeps a bounded sketch; only sketches are merged. One row per
    probability; an empty input gives null cut points.
    """
    arr = F.percentile_approx(F.col(value_col), list(map(float, probs)), accuracy)
    row = df.agg(arr.alias("_cuts"))
    return row.select(F.posexplode(F.coalesce(
        F.col("_cuts"), F.array_repeat(F.lit(None).cast("double"), len(probs)))).alias("_i", "cut_point")
    ).select(F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("percentile"),
             F.col("cut_point").cast("double").alias("cut_point"))


def cut_values(cuts: DataFrame, probs: Sequence[float]) -> list[float]:
    """Collect the (few) cut points in probability order; an empty population has cuts of 0.0."""
    found = {round(r["percentile"], 12): r["cut_point"] for r in cuts.collect()}
    if found and len(found) < len(set(probs)):
        raise RuntimeError(f"cut points for {sorted(found)} only, of {list(probs)}")
    out = []
    for p in probs:
        v = found.get(round(float(p), 12))
        out.append(0.0 if v is None else float(v))
    return out
