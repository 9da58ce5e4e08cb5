"""Order-dependent operators computed in time blocks.

A window over a whole series puts that series on one task, and a single long
series (one recorder, one market) is the normal case here. These operators cut
each series into fixed time blocks, work inside blocks in parallel, and stitch
the block edges through a small per-block summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch for TIMESTAMP or naive (UTC wall-clock) timestamps."""
    return F.unix_seconds(ts.cast("timestamp"))


def previous_instant(df: DataFrame, key: Sequence[str], ts: str, out: str = "prev_ts",
                     block_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add the previous ``ts`` of the same key (NULL for the first row).

    Rows must be unique per key and ``ts``. The lag is taken inside
    ``(key, block)`` windows; the first row of a block takes the last instant
    of the nearest earlier non-empty block from a per-block summary.
    """
    key = list(key)
    blk = F.floor(epoch_seconds(F.col(ts)) / F.lit(block_seconds))
    with_blk = df.withColumn("_blk", blk)
    local = with_blk.withColumn("_local_prev", F.lag(ts).over(Window.partitionBy(*key, "_blk").orderBy(ts)))
    blocks = (with_blk.groupBy(*key, "_blk").agg(F.max(ts).alias("_last"))
              .withColumn("_blk_prev", F.lag("_last").over(Window.partitionBy(*key).orderBy("_blk")))
              .select(*key, "_blk", "_blk_prev"))
    return (local.join(blocks, on=[*key, "_blk"], how="left")
            .withColumn(out, F.coalesce(F.col("_local_prev"), F.col("_blk_prev")))
            .drop("_blk", "_local_prev", "_blk_prev"))


def consecutive_runs(df: DataFrame, key: Sequence[str], ts: str, step_seconds: int, qualifies: Column,
                     value: str, peak: str = "absmax", block_seconds: int = DAY_SECONDS) -> DataFrame:
    """Maximal runs of qualifying rows whose instants are exactly ``step_seconds`` apart.

    Returns ``key..., start_ts, end_ts, samples, peak`` where ``peak`` is the
    value of largest magnitude with its sign (``absmax``) or the smallest value
    (``min``); ties go to the earliest row. Rows must be unique per key and ts.
    """
    key = list(key)
    q = (df.filter(qualifies)
         .select(*key, F.col(ts).alias("_ts"), F.col(value).alias("_v"))
         .withColumn("_e", epoch_seconds(F.col("_ts")))
         .withColumn("_blk", F.floor(F.col("_e") / F.lit(block_seconds))))
    rank_expr = -F.abs(F.col("_v")) if peak == "absmax" else F.col("_v")
    q = q.withColumn("_best", F.struct(rank_expr.alias("r"), F.col("_e").alias("e"), F.col("_v").alias("v")))
    in_block = Window.partitionBy(*key, "_blk").orderBy("_e")
    follows = F.lag("_e").over(in_block) + F.lit(step_seconds) == F.col("_e")
    q = (q.withColumn("_new", F.when(follows, 0).otherwise(1))
         .withColumn("_grp", F.sum("_new").over(in_block.rowsBetween(Window.unboundedPreceding, 0))))
    pieces = q.groupBy(*key, "_blk", "_grp").agg(
        F.min("_ts").alias("start_ts"), F.max("_ts").alias("end_ts"),
        F.min("_e").alias("_se"), F.max("_e").alias("_ee"),
        F.count(F.lit(1)).alias("samples"), F.min("_best").alias("_best"))
    blk_start = F.col("_blk") * F.lit(block_seconds)
    touches = ((F.col("_se") - F.lit(step_seconds) < blk_start)
               | (F.col("_ee") + F.lit(step_seconds) >= blk_start + F.lit(block_seconds)))
    cols = [*key, "start_ts", "end_ts", "samples", "_best"]
    interior = pieces.filter(~touches).select(*cols)
    edge = pieces.filter(touches)
    order = Window.partitionBy(*key).orderBy("_se")
    edge = edge.withColumn(
        "_new", F.when(F.lag("_ee").over(order) + F.lit(step_seconds) == F.col("_se"), 0).otherwise(1))
    edge = edge.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = edge.groupBy(*key, "_run").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("samples").alias("samples"), F.min("_best").alias("_best")).select(*cols)
    return (interior.unionByName(stitched)
            .select(*key, "start_ts", "end_ts", F.col("samples").cast("bigint").alias("samples"),
                    F.col("_best.v").alias("peak")))
