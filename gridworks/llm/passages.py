"""Removal of passages that repeat from document to document.

Every window of ``width`` consecutive words belongs to the bucket of its minimiser, the
smallest hash among its runs of ``ANCHOR`` words, so equal windows meet in one bucket.
Neighbouring windows mostly share their minimiser; they travel there together, as one
packed string of 64-bit window hashes. Two windows count as equal if minimiser and
hash both are: 128 bits in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridworks.llm.storage import text_rows

#: Words in the runs whose hashes compete as minimisers.
ANCHOR = 8
#: Words of text whose windows are computed and compared at once (a longer text is taken whole). It bounds a
#: task's memory, some 200 bytes a word; windows that repeat beyond it meet in their buckets.
BATCH_WORDS = 400_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit values with every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` word hashes: a polynomial in an odd number, modulo 2^64.

    Runs are doubled and joined, so the number of steps is the logarithm of the length.
    """
    total, done, factor = np.zeros(len(words) + 1, np.uint64), 0, 1
    power, power_length = words, 1
    while length:
        if length & 1:
            tail = power[done:]
            total = total[: len(tail)] + tail * np.uint64(factor)
            done += power_length
            factor = factor * pow(int(ODD), power_length, 1 << 64) % (1 << 64)
        length >>= 1
        if length:
            power = power[:-power_length] + power[power_length:] * np.uint64(pow(int(ODD), power_length, 1 << 64))
            power_length *= 2
    return _mixed(total)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs(breaks: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that ``breaks`` (true where a run begins) cuts ``n`` items into."""
    starts = np.flatnonzero(breaks)
    return starts, np.append(starts[1:], n)


def _first_copies(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For every item the position of the first one that is equal in group and hash."""
    order = np.lexsort((hashes, groups))
    g, h = groups[order], hashes[order]
    new = np.append(True, (g[1:] != g[:-1]) | (h[1:] != h[:-1]))
    firsts = np.empty(len(order), np.int64)
    firsts[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return firsts


def _packed(windows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each run of windows; the runs must follow each other without gaps."""
    offsets = np.append(starts, ends[-1:]).astype(np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(windows)])


COLUMNS = ["bucket", "id", "start", "length", "windows"]
#: ``windows`` is null in rows that already say: words ``start`` to ``start + length`` go.
SCHEMA = "bucket bigint, id bigint, start bigint, length bigint, windows binary"


def _removals(ids: np.ndarray, starts: np.ndarray, width: int) -> pa.RecordBatch:
    """Rows for the words that windows cover, given in order of id and start."""
    if not len(ids):
        return pa.RecordBatch.from_arrays([pa.array([], t) for t in (*[pa.int64()] * 4, pa.binary())], names=COLUMNS)
    first, end = _runs(np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)), len(ids))
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (_mixed(ids[first].astype(np.uint64)).view(np.int64), ids[first], starts[first], end - first + width - 1)]
        + [pa.nulls(len(first), pa.binary())], names=COLUMNS)


def _word_hashes(text: str) -> np.ndarray:
    """Hash of every word: 8 bytes each, where the words themselves would take some 50."""
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _windows_of(texts: list[tuple[int, np.ndarray]], width: int) -> Iterator[pa.RecordBatch]:
    """Packed windows of some documents, given by id and word hashes and ordered by id, each distinct window once.

    Of equal windows in several of these documents only those of the smallest id travel; the
    others are known to go. So a group of copies sends little more than one copy.
    """
    sizes = np.array([len(words) for _, words in texts])
    words = np.concatenate([words for _, words in texts])
    if len(words) < width:
        return
    n = len(words) - width + 1
    hashes = _run_hashes(words, width)[:n]
    anchors = _sliding_min(_run_hashes(words, ANCHOR), width - ANCHOR + 1)[:n]
    ends = np.cumsum(sizes)
    document = np.repeat(np.arange(len(texts)), sizes)[:n]
    at = np.flatnonzero(np.arange(n) + width <= ends[document])  # windows within one document
    if not len(at):
        return
    hashes, anchors, document = hashes[at], anchors[at], document[at]
    ids = np.array([i for i, _ in texts])[document]
    start = at - (ends - sizes)[document]
    repeated = ids[_first_copies(anchors, hashes)] < ids
    yield _removals(ids[repeated], start[repeated], width)

    hashes, anchors, ids, start = (x[~repeated] for x in (hashes, anchors, ids, start))
    first, end = _runs(np.append(True, (anchors[1:] != anchors[:-1]) | (ids[1:] != ids[:-1]) | (start[1:] != start[:-1] + 1)), len(ids))
    yield pa.RecordBatch.from_arrays([pa.array(anchors[first].view(np.int64)), pa.array(ids[first]), pa.array(start[first]),
                                      pa.array(end - first), _packed(hashes, first, end)], names=COLUMNS)


def _repeats(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Find windows that an earlier document has; rows come ordered by bucket and id.

    A bucket may go on over many batches: its distinct windows are carried along, each with
    the smallest id, so memory holds one batch and one bucket's distinct windows.
    """
    carried = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    for batch in batches:
        done = batch.filter(batch["windows"].is_null())
        yield done
        batch = batch.filter(batch["windows"].is_valid())
        if not len(batch):
            continue
        buckets, ids, starts, lengths = (batch[c].to_numpy() for c in COLUMNS[:4])
        # Only windows of buckets that hold several documents can repeat; the last bucket may go on.
        lone = np.ones(len(ids), bool)
        same = (buckets[1:] == buckets[:-1]) & (ids[1:] != ids[:-1])
        begins = np.append(True, buckets[1:] != buckets[:-1])
        several = np.bitwise_or.reduceat(np.append(False, same), np.flatnonzero(begins))
        lone = ~several[np.cumsum(begins) - 1] & (buckets != buckets[-1]) & ~np.isin(buckets, carried[0][:1])
        batch, buckets, ids, starts, lengths = (x[~lone] if isinstance(x, np.ndarray) else x.filter(pa.array(~lone))
                                                for x in (batch, buckets, ids, starts, lengths))
        hashes = np.frombuffer(b"".join(batch["windows"].to_pylist()), np.uint64)
        row = np.repeat(np.arange(len(ids)), lengths)
        start = starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        every = [np.concatenate(x) for x in zip(carried, (buckets[row], ids[row], hashes))]
        firsts = _first_copies(every[0], every[2])
        repeated = (every[1][firsts] < every[1])[len(carried[0]):]
        order = np.lexsort((start[repeated], ids[row][repeated]))
        yield _removals(ids[row][repeated][order], start[repeated][order], width)
        keep = (firsts == np.arange(len(firsts))) & (every[0] == buckets[-1])
        carried = tuple(x[keep] for x in every)


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Packed windows of all documents, given by id and text, some ``BATCH_WORDS`` words at a time."""
    held, words = [], 0
    for batch in batches:
        for i, text in zip(batch[0].to_pylist(), batch[1]):
            held.append((i, _word_hashes(text.as_py())))
            words += len(held[-1][1])
            if words > BATCH_WORDS:
                yield from _windows_of(sorted(held, key=lambda h: h[0]), width)
                held, words = [], 0
    if held:
        yield from _windows_of(sorted(held, key=lambda h: h[0]), width)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """Word ranges (``id``, ``start``, ``length``) covered by windows that a document with a smaller id also has.

    Ranges of one document may overlap. Rows with a null id or text have none.
    """
    rows = text_rows(docs, id_col, text_col).select(F.col("id").cast("bigint").alias("id"), "text").na.drop()
    windows = rows.mapInArrow(lambda batches: _cut(batches, width), SCHEMA).repartition("bucket").sortWithinPartitions("bucket", "id", "start")
    return windows.mapInArrow(lambda batches: _repeats(batches, width), SCHEMA).select("id", "start", "length")


def repeats_by_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """``repeated_passages`` with one row per document: the id and ``ranges``, starts and lengths in turn."""
    found = repeated_passages(docs, id_col, text_col, width)
    return found.groupBy(F.col("id").alias(id_col)).agg(F.flatten(F.collect_set(F.array("start", "length"))).alias("ranges"))


def stripped(text: str, ranges: str) -> Column:
    """``n_words``, ``n_removed`` and ``kept``: the words of a text outside its ranges, joined by one space.

    Marked as not deterministic, so that Spark computes it once where a filter and later columns use it.
    """
    return F.pandas_udf(_strip, "n_words bigint, n_removed bigint, kept string").asNondeterministic()(text, ranges)


def _strip(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    rows = []
    for text, gone in zip(texts, ranges):
        words = (text or "").encode().split()
        stay = np.ones(len(words), bool)
        for start, length in () if gone is None else np.reshape(gone, (-1, 2)):
            stay[start: start + length] = False
        kept = words if stay.all() else [words[i] for i in np.flatnonzero(stay).tolist()]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that a document with a smaller id also has.

    Words are runs of anything but ASCII white space, compared unchanged; windows are judged
    on the input, not on what is left. Returns one row per input row: the id, ``n_words``,
    ``n_removed`` and ``kept``, the words left, joined by one space. A null text has no
    words and keeps an empty text; rows with a null id keep all their words, and rows that
    repeat an id are judged alike, never against each other.
    """
    rows = text_rows(docs, id_col, text_col).join(repeats_by_document(docs, id_col, text_col, width).toDF("id", "ranges"), "id", "left")
    return rows.select(F.col("id").alias(id_col), stripped("text", "ranges").alias("left")).select(id_col, "left.*")
