"""Hard negatives for contrastive training: rows of other labels that score nearly as high as true matches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridworks.llm.storage import saved
from gridworks.llm.vectors import hilbert_keys, matrix, whole_vectors

#: Candidates in one packed block, anchors in one tree, and anchors that hang on one.
BLOCK_ROWS, TREE_ANCHORS, BRANCHES = 2048, 256, 16
#: Blocks that each tree visits first, to learn what scores are worth looking for.
FIRST_BLOCKS = 4
#: Parts of the list of blocks that are compared with the trees side by side.
SLOTS = 64
BLOCKS = "block bigint, label string, ids binary, vectors binary, centre array<double>, radius double, norm double"
ANCHORS = "id bigint, x array<bigint>, label string, tree bigint, place int, parent int, edge double, away double"
FOUND = "anchor_id bigint, win int, id bigint, score bigint"


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, str, np.ndarray, np.ndarray]]:
    """Number, label, ids and vectors of up to ``most`` consecutive rows of one label, by id."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, labels[1:] != labels[:-1])) if len(labels) else []
        for start, end in zip(starts, np.append(starts[1:], len(labels))):
            for at in range(start, end, most):
                part = batch.slice(at, min(most, end - at))
                yield number, labels[start], part["id"].to_numpy(), matrix(part["x"]).astype(float)
                number += 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, label, ids, points in _runs(batches, BLOCK_ROWS):
        order, centre = np.argsort(ids), points.mean(0)
        yield pa.RecordBatch.from_pydict({
            "block": [number], "label": [label], "ids": [ids[order].tobytes()], "vectors": [points[order].astype(np.int32).tobytes()],
            "centre": [centre.tolist()], "radius": [np.sqrt(((points - centre) ** 2).sum(1).max())],
            "norm": [np.sqrt((points ** 2).sum(1).max())]})


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors in spanning trees: the first is the root, every sixteenth hangs on it, the others on the nearest of these."""
    for number, label, ids, points in _runs(batches, TREE_ANCHORS):
        inner = np.arange(0, len(ids), BRANCHES)
        apart = np.sqrt(((points[:, None] - points[inner]) ** 2).sum(2))
        parent = inner[apart.argmin(1)]
        parent[inner] = 0
        edge = np.sqrt(((points - points[parent]) ** 2).sum(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(list(points.astype(np.int64)), pa.list_(pa.int64())), pa.array([label] * len(ids)),
             pa.array(np.full(len(ids), number)), pa.array(np.arange(len(ids), dtype=np.int32)), pa.array(parent.astype(np.int32)),
             pa.array(edge), pa.array(apart[:, 0])], names=["id", "x", "label", "tree", "place", "parent", "edge", "away"])


def tree_scores(anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, points: np.ndarray, low: np.ndarray,
                high: np.ndarray) -> np.ndarray:
    """Inner products of anchors and points, exact wherever they can lie between ``low`` and ``high`` of the anchor.

    Anchors are scored from the root down. A point's score at an anchor differs from that at
    the parent by at most the edge between the two times the point's norm, so only points
    for which this range meets the anchor's window are scored again. Others are NaN.
    """
    norms = np.sqrt((points ** 2).sum(1))
    middle, spread = np.zeros((len(anchors), len(points))), np.zeros((len(anchors), len(points)))
    known = np.zeros(middle.shape, bool)
    middle[0], known[0] = anchors[0] @ points.T, True
    places = np.arange(len(anchors))
    inner = places % BRANCHES == 0
    for level in (places[inner & (places > 0)], places[~inner]):
        middle[level] = middle[parent[level]]
        spread[level] = spread[parent[level]] + edge[level, None] * norms * (1 + 1e-9) + 0.5
        near = (middle[level] + spread[level] >= low[level, None]) & (middle[level] - spread[level] <= high[level, None])
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        cells = np.ix_(level[rows], columns)
        middle[cells], spread[cells], known[cells] = anchors[level[rows]] @ points[columns].T, 0, True
    return np.where(known, middle, np.nan)


def _best(scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row within its window; ties go to the first columns."""
    fits = (scores >= low[:, None]) & (scores <= high[:, None])
    rows, columns = np.flatnonzero(fits.any(1)), np.flatnonzero(fits.any(0))
    fits = fits[np.ix_(rows, columns)]
    order = np.where(fits, scores[np.ix_(rows, columns)], 0).astype(np.int64) * len(columns) + np.arange(len(columns))[::-1]
    order[~fits] = np.iinfo(np.int64).min
    top = np.argpartition(order, -k, axis=1)[:, -k:] if k < len(columns) else np.broadcast_to(np.arange(len(columns)), order.shape)
    row, place = np.nonzero(np.take_along_axis(fits, top, axis=1))
    return rows[row], columns[top[row, place]]


def _dot(a: str, b: str) -> Column:
    return F.expr(f"aggregate(zip_with({a}, {b}, (p, q) -> p * q), 0D, (s, v) -> s + v)")


def _visit(trees: DataFrame, blocks: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each block of ``pairs`` for every window of every anchor of the tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                members = batch["members"].slice(i, 1).flatten()
                parent, edge, anchor_ids = (members.field(c).to_numpy() for c in ("parent", "edge", "id"))
                anchors, low, high = (matrix(members.field(c)).astype(float) for c in ("x", "low", "high"))
                ids = np.frombuffer(batch["ids"][i].as_py(), np.int64)
                points = np.frombuffer(batch["vectors"][i].as_py(), np.int32).reshape(len(ids), -1).astype(float)
                scores = tree_scores(anchors, parent, edge, points, low.min(1), high.max(1))
                scores[anchor_ids[:, None] == ids] = np.nan
                for window in range(low.shape[1]):
                    row, column = _best(scores, low[:, window], high[:, window], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor_ids[row]), pa.array(np.full(len(row), window, np.int32)), pa.array(ids[column]),
                         pa.array(scores[row, column].astype(np.int64))], names=["anchor_id", "win", "id", "score"])

    packed = blocks.select("block", "ids", "vectors")
    return pairs.select("tree", "block").join(trees.select("tree", "members"), "tree").join(packed, "block").select(
        "members", "ids", "vectors").mapInArrow(run, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "win").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(anchors: DataFrame, windows: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` highest scores within each window of each anchor, among rows of its own label or of all others.

    ``windows`` holds for every anchor ``id`` the arrays ``low`` and ``high``. Blocks of candidates whose
    scores cannot meet any window of a tree are never fetched for it. Each tree first visits the few
    blocks with the highest scores at its root; what is found there raises the
    lower ends of the windows before the other blocks are judged.
    """
    def packed(windows: DataFrame) -> DataFrame:
        member = F.struct("place", "parent", "edge", "id", "x", "low", "high")
        return anchors.join(windows, "id").groupBy("tree").agg(
            F.sort_array(F.collect_list(member)).alias("members"), F.min("label").alias("label"), F.max("away").alias("reach"),
            F.min(F.array_min("low")).alias("lowest"), F.max(F.array_max("high")).alias("highest")).withColumn("root", F.col("members")[0]["x"])

    def pairs(trees: DataFrame) -> DataFrame:
        narrow = trees.select("tree", "root", "reach", "lowest", "highest", F.col("label").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
        others = blocks.select("block", "label", "centre", "radius", "norm", F.pmod(F.hash("block"), F.lit(SLOTS)).alias("slot"))
        score, about = _dot("root", "centre"), (F.sqrt(_dot("root", "root")) * F.col("radius") + F.col("reach") * F.col("norm")) * (1 + 1e-9) + 1
        wanted = F.col("label") == F.col("own") if same_label else F.col("label") != F.col("own")
        return narrow.join(others, "slot").filter(wanted).withColumn("score", score).withColumn("about", about).filter(
            (F.col("score") + F.col("about") >= F.col("lowest")) & (F.col("score") - F.col("about") <= F.col("highest")))

    trees = packed(windows)
    nearest = Window.partitionBy("tree").orderBy(F.desc("score"), "block")
    first = saved(pairs(trees).withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= FIRST_BLOCKS).select("tree", "block"), "first-blocks")
    seen = saved(_ranked(_visit(trees, blocks, first, k), k), "first-found")
    worst = seen.filter(F.col("rank") == k).groupBy(F.col("anchor_id").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("win", F.col("score").cast("double")))).alias("worst"))
    raised = windows.join(worst, "id", "left").select(
        "id", F.transform("low", lambda low, i: F.greatest(low, F.col("worst")[i])).alias("low"), "high")
    tighter = packed(raised)
    rest = pairs(tighter).join(first, ["tree", "block"], "left_anti")
    return _ranked(seen.drop("rank").union(_visit(tighter, blocks, rest, k)), k)


def mine(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
         scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of every anchor, a row that fulfils the SQL condition ``is_anchor`` on ``id``.

    The score of two rows is the inner product of their vectors, each component c taken as
    floor(``scale`` * c). An anchor's positives are the ``positives`` rows of its label with the highest
    scores; for each, its negatives are the ``negatives`` rows of other labels that score highest among
    those with ``lowest`` to ``highest`` percent of the positive's score. Ties go to smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id or a label take no part, nor do the vectors that
    ``whole_vectors`` leaves out; of rows that share an id one counts, that with the smallest label and
    vector. Positives with a score of zero or less, or without such negatives, give no rows.

    Anchors near each other form spanning trees, whose edges bound the scores of a block of candidates.
    Whatever the size of a label, its rows are many blocks, and each visit of a tree to a
    block reports a few rows an anchor.
    """
    whole = whole_vectors(rows, scale, id_col, vector_col, F.col(label_col).cast("string").alias("label")).filter("id is not null and label is not null")
    single = whole.groupBy(F.col("id").cast("bigint").alias("id")).agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.x", "row.label")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = matrix(batch["x"]).astype(float)
                points /= np.maximum(1, np.sqrt((points ** 2).sum(1)))[:, None]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(points, 0, points.shape[1] ** -0.5))], names=["id", "x", "label", "key"])

    keyed = saved(single.mapInArrow(keys, "id bigint, x array<bigint>, label string, key bigint"), "keyed")
    along = lambda some: some.repartitionByRange("label", "key", "id").sortWithinPartitions("label", "key", "id")
    blocks = saved(along(keyed).mapInArrow(_blocks, BLOCKS), "blocks")
    anchors = saved(along(keyed.filter(is_anchor)).mapInArrow(_trees, ANCHORS), "anchors")

    any_score = anchors.select("id", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    matches = saved(search(anchors, any_score, blocks, True, positives).select(
        "anchor_id", (F.col("rank") - 1).alias("win"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    # Whole bounds of 100 * negative between lowest and highest * positive; none where the score is not positive.
    low, high = -F.expr(f"(-{lowest} * positive_score) div 100"), F.expr(f"({highest} * positive_score) div 100")
    window = F.struct("win", F.when(score > 0, low).cast("double").alias("low"), F.when(score > 0, high).cast("double").alias("high"))
    given = matches.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("win", window))).alias("by"))
    places = F.sequence(F.lit(0), F.lit(positives - 1))
    windows = saved(given.select("id", F.transform(places, lambda i: F.coalesce(F.col("by")[i]["low"], F.lit(float("inf")))).alias("low"),
                                 F.transform(places, lambda i: F.coalesce(F.col("by")[i]["high"], F.lit(float("-inf")))).alias("high")), "windows")
    found = search(anchors, windows, blocks, False, negatives)
    return found.join(matches, ["anchor_id", "win"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
