"""Keep one row per key: first in an order, or latest version.

Both are aggregates, so Spark combines partially on the map side and a hot key never lands
whole on one task (unlike a window with ``row_number``). One order column of fixed width
and such values make it a hash aggregate, which needs no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] | None,
          latest: bool, count_as: str | None) -> DataFrame:
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order]
    values = [c for c in values if c not in order]
    if len(order) == 1:
        pick, end = (F.max_by, F.max) if latest else (F.min_by, F.min)
        counts = [F.count(F.lit(1)).alias(count_as)] if count_as else []
        return df.groupBy(*keys).agg(end(order[0]).alias(order[0]), *[pick(c, order[0]).alias(c) for c in values], *counts)
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *values)
    picked = F.max(packed) if latest else F.min(packed)
    aggs = [picked.alias("_pick")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_pick._o{i}").alias(c) for i, c in enumerate(order) if c not in keys]
    cols += [F.col(f"_pick.{c}").alias(c) for c in values]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] | None = None,
               count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row smallest in ``order`` (NULL values are kept).

    With one order column, which must not be NULL, rows that tie must be copies.
    """
    return _pick(df, keys, order, values, latest=False, count_as=count_as)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] | None = None,
                count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row largest in ``order``, taken whole; ties as in ``keep_first``."""
    return _pick(df, keys, order, values, latest=True, count_as=count_as)
