"""Nearest neighbours of many query vectors along shifted space-filling curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridworks.llm.storage import saved
from gridworks.llm.vectors import BLOCK_ROWS, hilbert_keys, matrix, unpacked, usable

FOUND = "query_id bigint, id bigint, distance double"
PACKED = "ids binary, vectors binary, bounds binary"


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=["query_id", "id", "distance"])


def _nearest(query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, ids: np.ndarray, rows: np.ndarray,
             k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest ``rows`` no farther than its bound, exactly measured."""
    square = (queries ** 2).sum(1)[:, None] + (rows ** 2).sum(1) - 2 * queries @ rows.T
    slack = 1e-9 * ((queries ** 2).sum(1) + (rows ** 2).sum(1).max())
    kth = np.partition(square, k, axis=1)[:, k] if k < square.shape[1] else np.full(len(queries), np.inf)
    for i, (query_id, query) in enumerate(zip(query_ids, queries)):
        near = np.flatnonzero(square[i] <= min(kth[i], bounds[i] ** 2) + 2 * slack[i])
        near = near[ids[near] != query_id]
        distance = np.sqrt(((rows[near] - query) ** 2).sum(1))
        best = np.lexsort((ids[near], distance))[:k]
        yield np.full(len(best), query_id), ids[near][best], distance[best]


def _packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, v, bound) in packed blocks, in the order they come."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            yield pa.RecordBatch.from_pydict({
                "ids": [part["id"].to_numpy().tobytes()], "vectors": [matrix(part["v"]).tobytes()],
                "bounds": [part["bound"].to_numpy().tobytes()]})


def nearest(rows: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            curves: int = 4) -> DataFrame:
    """The ``k`` nearest rows, by Euclidean distance, of every row that fulfils ``is_query``.

    ``is_query`` is an SQL condition on ``id``. Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``distance``, nearest first and ties by id; fewer than ``k`` where the table
    has no more. A query is never its own neighbour. Vectors that are null, zero, not
    finite or of an odd length take no part; rows that repeat an id count once.

    All rows are ordered along several Hilbert curves of shifted projections and
    range-partitioned by their place. Each query meets the rows in the key windows around it;
    the windows of all curves are merged and ranked. The distance to the last neighbour found
    then bounds what is left to check: blocks of rows along the first curve, of which only
    those whose bounding ball comes nearer are measured. So nothing is missed, and the more
    the vectors cluster, the fewer blocks are left.
    """
    vectors = usable(rows, id_col, vector_col).withColumn("query", F.expr(is_query))
    spread = vectors.agg(F.sqrt(F.avg(F.expr("aggregate(v, 0D, (s, x) -> s + x * x) / size(v)")))).first()[0] or 1.0

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = matrix(batch["v"])
                for curve in range(curves):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), curve, np.int32)),
                                                      pa.array(hilbert_keys(points, curve, spread)), *batch.columns],
                                                     names=["curve", "key", *batch.schema.names])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query against its own and the next key window, so that every border is bridged."""
        last = None
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                own = batch.slice(at, BLOCK_ROWS)
                both = pa.Table.from_batches([last, own] if last else [own]).combine_chunks().to_batches()[0]
                asked = np.flatnonzero(both["query"].to_numpy(zero_copy_only=False))
                if len(asked):
                    ids, points = both["id"].to_numpy(), matrix(both["v"])
                    yield _batch(*zip(*_nearest(ids[asked], points[asked], np.full(len(asked), np.inf), ids, points, k)))
                last = own

    along = vectors.mapInArrow(keys, "curve int, key bigint, id bigint, v array<double>, query boolean")
    ordered = along.repartitionByRange("curve", "key").sortWithinPartitions("curve", "key", "id")
    merged = saved(ordered.mapInArrow(windows, FOUND).distinct(), "windows")
    bounds = _ranked(merged, k).groupBy("query_id").agg(F.when(F.count("*") == k, F.max("distance")).alias("bound"))

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, query_ids = (np.frombuffer(block[c], np.int64) for c in ("ids", "query_ids"))
                points, queries = unpacked(block["vectors"], len(ids)), unpacked(block["query_vectors"], len(query_ids))
                bound = np.frombuffer(block["query_bounds"], float)
                centre = points.mean(0)
                radius = np.sqrt(((points - centre) ** 2).sum(1).max())
                open_ = np.sqrt(((queries - centre) ** 2).sum(1)) - radius <= bound * (1 + 1e-9)
                if open_.any():
                    yield _batch(*zip(*_nearest(query_ids[open_], queries[open_], bound[open_], ids, points, k)))

    first = along.filter("curve = 0").repartitionByRange("key").sortWithinPartitions("key", "id")
    blocks = saved(first.withColumn("bound", F.lit(0.0)).mapInArrow(_packed_blocks, PACKED).drop("bounds"), "blocks")
    asked = vectors.filter("query").join(bounds, F.col("id") == F.col("query_id"), "left").withColumn(
        "bound", F.coalesce("bound", F.lit(float("inf"))))
    queries = saved(asked.mapInArrow(_packed_blocks, PACKED).toDF("query_ids", "query_vectors", "query_bounds"), "queries")
    # The stated queries against all rows, a thousand by a thousand.
    left = blocks.crossJoin(queries).mapInArrow(rest, FOUND)
    return _ranked(merged.union(left).distinct(), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
