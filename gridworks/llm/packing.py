"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridworks.llm.storage import saved, text_rows
from gridworks.llm.tokens import Encoder, pack_ids

#: Pieces ranked by one task for one length.
RANKED_TOGETHER = 200_000


def plan_packs(histogram: dict[int, int], size: int) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Shortest-pack-first packing of a length histogram.

    Lengths are placed longest first, each into the emptiest packs that still have
    room; only what fits nowhere opens new packs. Packs that hold the same lengths are
    one pattern with a count, so the work depends on ``size`` alone, not on the number
    of documents.

    Returns rows (length, first rank, items in a row, offset of the first, first
    sequence, sequences), sorted, and the number of sequences: of the pieces of a length,
    those from the first rank on go to these sequences, so many to each.
    """
    open_packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    fills: list[int] = []

    def put(fill: int, count: int, runs: tuple) -> None:
        if not open_packs[fill]:
            insort(fills, fill)
        open_packs[fill].append((count, runs))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and fills and fills[0] + length <= size:
            fill = fills[0]
            count, runs = open_packs[fill].pop()
            if not open_packs[fill]:
                fills.pop(0)
            taken = min(count, left)
            if taken < count:
                put(fill, count - taken, runs)
            put(fill + length, taken, (*runs, (length, 1, fill)))
            left -= taken
        together = size // length
        if left >= together:
            put(together * length, left // together, ((length, together, 0),))
        if left % together:
            put(left % together * length, 1, ((length, left % together, 0),))
    rows, ranks, sequence = [], defaultdict(int), 0
    for fill in fills:
        for count, runs in open_packs[fill]:
            for length, items, offset in runs:
                rows.append((length, ranks[length], items, offset, sequence, count))
                ranks[length] += items * count
            sequence += count
    return sorted(rows), sequence


def cut_pieces(docs: DataFrame, definition: str, size: int, end_id: int, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and cut them into pieces of at most ``size`` ids.

    One row per piece: the id, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and ``doc_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(shared.value), pack_ids([end_id])
        for batch in batches:
            rows = []
            for i, text in enumerate(batch[1]):
                ids = encoder.encode(text.as_py()) + end
                rows += [(i, at // 4, min(size, (len(ids) - at) // 4), zlib.crc32(ids[at: at + 4 * size]), len(ids) // 4)
                         for at in range(0, len(ids), 4 * size)]
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch[0].take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                                             names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def _ranked(pieces: DataFrame) -> DataFrame:
    """``rank`` from 0 among the pieces of equal length, without gathering a length in one task.

    Pieces are dealt by hash; each share is numbered on its own, after those of the
    shares before it, whose counts are summed first.
    """
    shares = pieces.count() // RANKED_TOGETHER + 1
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("id", "start"), F.lit(shares)))
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
              .select("length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    own = Window.partitionBy("length", "share").orderBy("id", "start", "ids_crc32")
    return (dealt.withColumn("own", F.row_number().over(own) - 1).join(before, ["length", "share"])
            .withColumn("rank", F.col("own") + F.col("before")).drop("own", "before", "share"))


def pack(docs: DataFrame, definition: str, size: int = 4096, end_id: int = 2, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack every document, with ``end_id`` after it, into sequences of at most ``size`` ids.

    Returns one row per piece of a document: the columns of ``cut_pieces``,
    ``sequence_id`` and ``offset``, the piece's place in that sequence. Sequences are
    filled from 0 without gaps. Null and empty texts are one piece holding only
    ``end_id``; repeated rows are packed once each; an empty table has no sequences.

    Documents are tokenized once. Only the length histogram, at most ``size`` rows,
    reaches the driver, and only the packing patterns go back to the executors.
    """
    pieces = saved(cut_pieces(docs, definition, size, end_id, id_col, text_col), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, _ = plan_packs(histogram, size)
    table = np.array(plan, np.int64).reshape(-1, 6)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, firsts, items, offsets, sequences, _ = shared.value.T
        # Ranks stay below 2^50, so length and first rank make one ordered key.
        row = np.searchsorted((lengths << 50) + firsts, (length.to_numpy() << 50) + rank.to_numpy(), "right") - 1
        copy, item = np.divmod(rank.to_numpy() - firsts[row], items[row])
        return pd.DataFrame({"sequence_id": sequences[row] + copy, "offset": offsets[row] + item * length.to_numpy()})

    return _ranked(pieces).withColumn("at", place("length", "rank")).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset")
