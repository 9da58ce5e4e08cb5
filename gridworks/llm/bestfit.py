"""Best-fit packing of tokenized documents into as few sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridworks.llm.packing import cut_pieces
from gridworks.llm.storage import saved

#: Gaps (kind 0) and items (kind 1) of one sweep, and a row for each task (kind 2). ``free`` is all the room in a gap's sequence.
SWEPT = "size bigint, kind int, id bigint, part int, free bigint, level bigint, task int"


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``level``: gaps less items so far, among the rows of this task; a last row has the total."""
    level, task = 0, TaskContext.get().partitionId()
    for batch in batches:
        if len(batch):
            levels = level + np.cumsum(1 - 2 * batch["kind"].to_numpy().astype(np.int64))
            level = levels[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(levels), pa.array(np.full(len(batch), task, np.int32))],
                                             names=[*batch.schema.names, "level", "task"])
    yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(
        (0, 2, 0, 0, 0, level, task), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32()))],
        names=["size", "kind", "id", "part", "free", "level", "task"])


def sweep(gaps: DataFrame, items: DataFrame) -> DataFrame:
    """Match every item with the smallest gap that holds it and that no longer item takes.

    Gaps and items are range-sorted together, largest first. Walking down this order, a gap
    climbs one level and an item descends one, so at any level gaps and items take turns:
    an item belongs to the gap before it at its level. Tasks count the levels of their own
    range, and the totals of the ranges before are added after. Of items that
    want the same gap, the first in order gets it, the next one the gap below, and so on.

    Returns all rows with ``matched``; for matched gaps ``item`` and ``length`` say what fills them.
    """
    order = [F.desc("size"), F.col("kind"), F.col("id"), F.col("part")]
    rows = gaps.select("size", F.lit(0).alias("kind"), "id", "part", "free").union(
        items.select("size", F.lit(1), "id", F.lit(0), F.lit(0).cast("bigint")))
    ranges = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_levels, SWEPT), "ranges")
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.filter("kind = 2").select("task", F.coalesce(F.sum("level").over(earlier), F.lit(0)).alias("before"))
    # An item leaves the level that it was on, so it counts as one above where it ends.
    level = F.col("level") + F.col("before") + F.col("kind")
    along = Window.partitionBy("at").orderBy(F.desc("size"), "kind")
    return ranges.filter("kind < 2").join(F.broadcast(before), "task").withColumn("at", level).select(
        "kind", "id", "part", "size", "free", F.lead("id").over(along).alias("item"), F.lead("size").over(along).alias("length"),
        F.coalesce(F.when(F.col("kind") == 0, F.lead("kind").over(along) == 1).otherwise(F.lag("kind").over(along) == 0),
                   F.lit(False)).alias("matched"))


def assign(items: DataFrame, size: int) -> DataFrame:
    """Assign items (``id``, unique, and ``size`` from 1 to ``size``) to sequences with room for ``size``.

    Returns ``id``, ``sequence_id`` and ``offset``. Works in rounds: every gap takes the item
    that fits it best, then gaps are measured anew. A gap with room for several of the longest items
    left is offered in as many parts. New sequences are opened for items longer than
    any gap, never more than their total length needs.
    """
    spark = items.sparkSession
    gaps = spark.range(0).select("id", F.lit(0).cast("bigint").alias("free"))
    opened, placed = 0, []
    while True:
        widest = gaps.agg(F.max("free")).first()[0] or 0
        longest, homeless = items.agg(F.max("size"), F.sum(F.when(F.col("size") > widest, F.col("size")))).first()
        if not longest:
            break
        new = -(-(homeless or 0) // size)
        gaps = gaps.union(spark.range(opened, opened + new).select("id", F.lit(size).cast("bigint")))
        opened += new
        parts = F.greatest(F.lit(1), F.floor(F.col("free") / longest)).cast("int")
        offered = gaps.withColumn("parts", parts).select(
            "id", "free", F.floor(F.col("free") / F.col("parts")).alias("size"), F.explode(F.sequence(F.lit(1), "parts")).alias("part"))
        swept = saved(sweep(offered, items), "swept")
        taken = F.when(F.col("matched"), F.col("length")).otherwise(0)
        gaps = saved(swept.filter("kind = 0").groupBy("id").agg((F.max("free") - F.sum(taken)).alias("free")).filter("free > 0"), "gaps")
        items = swept.filter("kind = 1 and not matched").select("id", "size")
        placed.append(swept.filter("kind = 0 and matched").select(
            F.col("item").alias("id"), F.col("id").alias("sequence_id"), F.lit(len(placed)).alias("round"), "part", "length"))
    if not placed:
        return items.select("id", F.col("id").alias("sequence_id"), F.col("size").alias("offset"))
    inside = Window.partitionBy("sequence_id").orderBy("round", "part").rowsBetween(Window.unboundedPreceding, -1)
    return reduce(DataFrame.union, placed).select(
        "id", "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def pack(docs: DataFrame, definition: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack every document, with ``end_id`` after it, into few sequences of at most ``size`` ids.

    Only documents longer than ``size`` are cut, into pieces of ``size`` and a last one that may be
    shorter. Returns one row per piece: the id, ``piece`` from 0, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset``; pieces follow each other in a sequence without gaps. Null and empty texts are one
    piece holding only ``end_id``; repeated rows and rows that share an id or have none are
    packed once each; an empty table has no sequences.
    """
    pieces = saved(cut_pieces(docs, definition, size, end_id, id_col, text_col).withColumn("item", F.monotonically_increasing_id()), "pieces")
    places = assign(pieces.select(F.col("item").alias("id"), F.col("length").alias("size")), size)
    return pieces.join(places.withColumnRenamed("id", "item"), "item").select(
        F.col("id").alias(id_col), F.floor(F.col("start") / size).cast("int").alias("piece"), "start", "length", "ids_crc32",
        "sequence_id", "offset")
