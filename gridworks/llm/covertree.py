"""Near-duplicate embeddings: exact threshold pairs by traversing pairs of cover trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridworks.llm.components import connected_components
from gridworks.llm.storage import saved
from gridworks.llm.vectors import BLOCK_ROWS, hilbert_keys, matrix, unpacked, usable

#: Covering radii of the levels below the root, each half of the one above (unit vectors).
RADII = (1.0, 0.5, 0.25, 0.125)
TREE = "label string, block bigint, ids binary, vectors binary, levels binary, centre array<double>, radius double"
#: Allowance for rounding when bounds are compared.
SLACK = 1e-9


def build_tree(points: np.ndarray) -> np.ndarray:
    """Cover tree of unit vectors: for each level, the root first, the node each point belongs to.

    A node is named by the point at its centre. A node's points split at the next level:
    those within the level's radius stay, each further centre is a point not covered yet.
    """
    distance = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T))
    levels = [np.zeros(len(points), np.int32)]
    for radius in RADII:
        parent = levels[-1]
        node = np.where(distance[np.arange(len(points)), parent] <= radius, parent, -1).astype(np.int32)
        for centre in range(len(points)):
            if node[centre] < 0:
                node[(node < 0) & (parent == parent[centre]) & (distance[centre] <= radius)] = centre
        levels.append(node)
    return np.array([*levels, np.arange(len(points), dtype=np.int32)])


def linked_points(a: np.ndarray, tree_a: np.ndarray, b: np.ndarray, tree_b: np.ndarray, least: float) -> np.ndarray:
    """Which points of two trees have a cosine of at least ``least``, as a matrix.

    Both trees are descended together. A pair of nodes is dropped as soon as the distance of
    their centres exceeds the two covering radii plus the threshold distance.
    """
    reach = np.sqrt(2 - 2 * least) + SLACK
    alive, above = np.ones((1, 1), bool), None
    for level_a, level_b in zip(tree_a[:-1], tree_b[:-1]):
        (nodes_a, own_a), (nodes_b, own_b) = (np.unique(level, return_inverse=True) for level in (level_a, level_b))
        if above:
            alive = alive[np.ix_(above[0][nodes_a], above[1][nodes_b])]
        covering = []
        for points, nodes, own in ((a, nodes_a, own_a), (b, nodes_b, own_b)):
            radius = np.zeros(len(nodes))
            np.maximum.at(radius, own, np.sqrt(((points - points[nodes[own]]) ** 2).sum(1)))
            covering.append(radius)
        apart = np.sqrt(np.maximum(0, 2 - 2 * a[nodes_a] @ b[nodes_b].T))
        alive = alive & (apart <= covering[0][:, None] + covering[1] + reach + SLACK)
        if not alive.any():
            return np.zeros((len(a), len(b)), bool)
        above = own_a, own_b
    rows, columns = np.flatnonzero(alive.any(1)[above[0]]), np.flatnonzero(alive.any(0)[above[1]])
    linked = np.zeros((len(a), len(b)), bool)
    linked[np.ix_(rows, columns)] = (a[rows] @ b[columns].T >= least) & alive[np.ix_(above[0][rows], above[1][columns])]
    return linked


def _groups(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each point of either side reaches through ``linked``."""
    top = np.iinfo(np.int64).max
    a, b = ids_a.copy(), ids_b.copy()
    while True:
        new_a = np.minimum(a, np.where(linked, b, top).min(1, initial=top))
        new_b = np.minimum(b, np.where(linked, new_a[:, None], top).min(0, initial=top))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A tree for every thousand or fewer neighbouring vectors of one label; rows come in that order."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, labels[1:] != labels[:-1])) if len(labels) else []
        for start, end in zip(starts, np.append(starts[1:], len(labels))):
            for at in range(start, end, BLOCK_ROWS):
                part = batch.slice(at, min(BLOCK_ROWS, end - at))
                points = matrix(part["v"])
                radius = float(np.sqrt(((points - points[0]) ** 2).sum(1).max()))
                yield pa.RecordBatch.from_pydict({
                    "label": [labels[start]], "block": [number], "ids": [part["id"].to_numpy().tobytes()],
                    "vectors": [points.tobytes()], "levels": [build_tree(points).tobytes()], "centre": [points[0].tolist()], "radius": [radius]})
                number += 1


def similar_vectors(rows: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Link all vectors of equal label whose cosine is at least ``least``.

    Returns, for every vector with a link, ``id``, ``n_links`` and ``component``, the smallest
    id it reaches. Null labels and improper vectors have no links.

    Vectors are ordered by label and place on a Hilbert curve and cut into blocks, so a label
    of any size is many blocks; each has a cover tree. Pairs of trees whose covering balls
    come near enough are traversed together, each pair in a task of its own; it reports one
    row per linked vector, never the pairs.
    """
    proper = usable(rows, id_col, vector_col, F.col(label_col).cast("string").alias("label")).filter("label is not null")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = matrix(batch["v"])
                points = points / np.sqrt((points ** 2).sum(1))[:, None]
                vectors = pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch["id"], vectors, batch["label"], pa.array(hilbert_keys(points, 0, points.shape[1] ** -0.5))],
                                                 names=["id", "v", "label", "key"])

    ordered = (proper.mapInArrow(keys, "id bigint, v array<double>, label string, key bigint")
               .repartitionByRange("label", "key").sortWithinPartitions("label", "key", "id"))
    trees = saved(ordered.mapInArrow(_trees, TREE), "trees")

    narrow = trees.select("label", "block", "centre", "radius")
    other = narrow.toDF("label", "other", "other_centre", "other_radius")
    apart = F.expr("sqrt(aggregate(zip_with(centre, other_centre, (x, y) -> (x - y) * (x - y)), 0D, (s, x) -> s + x))")
    near = narrow.join(other, "label").filter("block <= other").filter(
        apart <= F.col("radius") + F.col("other_radius") + float(np.sqrt(2 - 2 * least) + SLACK)).select("block", "other")
    packed = trees.select("block", "ids", "vectors", "levels")
    pairs = near.join(packed, "block").join(
        packed.toDF("other", "other_ids", "other_vectors", "other_levels"), "other")

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pair = batch.slice(i, 1).to_pylist()[0]
                (ids_a, a, tree_a), (ids_b, b, tree_b) = (
                    (ids := np.frombuffer(pair[side + "ids"], np.int64), unpacked(pair[side + "vectors"], len(ids)),
                     np.frombuffer(pair[side + "levels"], np.int32).reshape(-1, len(ids))) for side in ("", "other_"))
                linked = linked_points(a, tree_a, b, tree_b, least)
                linked &= ids_a[:, None] != ids_b
                rows, columns = linked.any(1), linked.any(0)
                groups = _groups(linked[np.ix_(rows, columns)], ids_a[rows], ids_b[columns])
                sides = [(ids_a[rows], linked.sum(1)[rows], groups[0])]
                if pair["block"] != pair["other"]:
                    sides.append((ids_b[columns], linked.sum(0)[columns], groups[1]))
                for side in sides:
                    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in side], names=["id", "n", "reached"])

    links = saved(pairs.mapInArrow(traverse, "id bigint, n bigint, reached bigint"), "links")
    groups = connected_components(links.select("id", "reached"))
    return links.groupBy("id").agg(F.sum("n").alias("n_links")).join(
        groups.withColumnRenamed("node", "id"), "id")


def near_duplicates(rows: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Every row with its links: the id, ``n_links``, ``component_id`` and ``kept``.

    ``kept`` marks the row with the smallest id of each component, which includes rows
    without links. Rows with a null id are kept and in no component.
    """
    links = similar_vectors(rows, least, id_col, vector_col, label_col)
    own = F.coalesce("component", "id")
    return rows.select(F.col(id_col).alias("id")).join(links, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"),
        F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"))
