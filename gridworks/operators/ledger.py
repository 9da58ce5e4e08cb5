"""Clamped running balance (battery charge) per entity.

Each event is the function ``x -> min(hi, max(lo, x + s))``: a charge of e kWh
is (s=e, lo=-inf, hi=capacity), a discharge (s=-e, lo=0, hi=+inf). The clamp
acts at every step, so a clamped running sum would be wrong. These functions
compose into the same form:

    g after f = (s_f + s_g, clamp(lo_f + s_g, lo_g, hi_g), clamp(hi_f + s_g, lo_g, hi_g))

which allows a parallel prefix scan:

1. all events are sorted by entity and time into ranges of about equal size, one a task, so an entity
   with many events, even within a day, spans several;
2. each task composes the functions of an entity from the start of its range;
3. of entities that span ranges, the functions of whole ranges are folded in order, which gives the
   balance that each range opens with. These are fewer than there are tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridworks.session import new_work_dir

INF = float("inf")


def _clamp(v: Column, lo: Column, hi: Column) -> Column:
    return F.least(hi, F.greatest(lo, v))


def event_function(is_charge: Column, energy: Column, capacity: Column) -> tuple[Column, Column, Column]:
    """(s, lo, hi) of one event; ``energy`` is the positive amount moved."""
    s = F.when(is_charge, energy).otherwise(-energy)
    lo = F.when(is_charge, F.lit(-INF)).otherwise(F.lit(0.0))
    hi = F.when(is_charge, capacity).otherwise(F.lit(INF))
    return s, lo, hi


def _values(moves: bool) -> list[str]:
    return ["_x", "_s", "_lo", "_hi"] + (["_step", "_x0", "_s0", "_lo0", "_hi0"] if moves else [])


def _scan(batches: Iterator[pa.RecordBatch], moves: bool = False) -> Iterator[pa.RecordBatch]:
    """For every sorted event the balance from 0 (``_x``) and the function of all its entity's events so far in this task.

    With ``moves`` also the event's own step and the same four values before the event.
    """
    task, entity = TaskContext.get().partitionId(), None
    x, s, lo, hi = 0.0, 0.0, -INF, INF
    for batch in batches:
        rows = []
        for ent, step, low, high in zip(*(batch[c].to_pylist() for c in ("_ent", "_s", "_lo", "_hi"))):
            if ent != entity:
                entity, x, s, lo, hi = ent, 0.0, 0.0, -INF, INF
            before = (step, x, s, lo, hi) if moves else ()
            x, lo, hi = (min(high, max(low, v + step)) for v in (x, lo, hi))
            s += step
            rows.append((x, s, lo, hi, *before))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("_ent", "_id", "_ts", "_seq")), *map(pa.array, zip(*rows)), pa.array([task] * len(rows), pa.int32())],
                names=["_ent", "_id", "_ts", "_seq", *_values(moves), "_task"])


def _open_step(acc: Column, b: Column) -> Column:
    """Advance the running balance over one range and record the range's opening value."""
    f = b["_f"]
    return F.struct(
        _clamp(acc["x"] + f["_s"], f["_lo"], f["_hi"]).alias("x"),
        F.array_append(acc["opens"], F.struct(b["_task"].alias("_task"), acc["x"].alias("_start"))).alias("opens"))


def clamped_balance(events: DataFrame, entity: str, event_id: str, ts: str, seq: str,
                    s: str = "s", lo: str = "lo", hi: str = "hi", out: str = "balance",
                    moves: bool = False) -> DataFrame:
    """Balance after each event, starting at 0 per entity, in order of (ts, seq, event id).

    ``events`` holds one row per event with its function columns (s, lo, hi).
    Returns ``entity, event_id, ts, seq, out``; with ``moves`` also ``asked``, the event's signed
    amount, and ``moved``, the part of it that the limits let through.
    """
    ev = events.select(F.col(entity).alias("_ent"), F.col(event_id).alias("_id"), F.col(ts).alias("_ts"), F.col(seq).alias("_seq"),
                       F.col(s).alias("_s"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
    order = ["_ent", "_ts", "_seq", "_id"]
    kinds = ", ".join(f"{c} {ev.schema[c].dataType.simpleString()}" for c in ("_ent", "_id", "_ts", "_seq"))
    stored = new_work_dir(events.sparkSession, "ledger")
    (ev.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(partial(_scan, moves=moves), f"{kinds}, {', '.join(f'{c} double' for c in _values(moves))}, _task int").write.parquet(stored))
    scanned = events.sparkSession.read.parquet(stored)

    last = F.max_by(F.struct("_s", "_lo", "_hi"), F.struct("_ts", "_seq", "_id"))
    spanning = scanned.groupBy("_ent").agg(F.min("_task").alias("_a"), F.max("_task").alias("_b")).filter("_a < _b").select("_ent")
    ranges = scanned.join(F.broadcast(spanning), "_ent").groupBy("_ent", "_task").agg(last.alias("_f"))
    init = F.struct(F.lit(0.0).alias("x"), F.array().cast("array<struct<_task:int,_start:double>>").alias("opens"))
    opens = ranges.groupBy("_ent").agg(
        F.aggregate(F.array_sort(F.collect_list(F.struct("_task", "_f"))), init, _open_step)["opens"].alias("_opens")).select(
        "_ent", F.inline("_opens"))

    def balance(x: str, s: str, lo: str, hi: str) -> Column:
        return F.when(F.col("_start").isNull(), F.col(x)).otherwise(_clamp(F.col("_start") + F.col(s), F.col(lo), F.col(hi)))

    after = balance("_x", "_s", "_lo", "_hi")
    moved = [F.col("_step").alias("asked"), (after - balance("_x0", "_s0", "_lo0", "_hi0")).alias("moved")] if moves else []
    return scanned.join(F.broadcast(opens.filter("_start <> 0")), ["_ent", "_task"], "left").select(
        F.col("_ent").alias(entity), F.col("_id").alias(event_id), F.col("_ts").alias(ts), F.col("_seq").alias(seq), after.alias(out), *moved)
