"""Near-duplicate texts by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridworks.llm.components import connected_components
from gridworks.llm.storage import saved, text_rows

#: Shingles whose bits are counted at once; bounds the memory a long text takes.
BLOCK = 1 << 16
#: Most fingerprints compared pair by pair under one signature.
CROWDED = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text as a signed integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A bit is set
    if it is set in over half of the shingles' XXH64 values (seed 42).
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    take = min(shingle, len(words))
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - take + 1]
    ends = ends[take - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        values = np.array([hashed(joined[a:b], 42) for a, b in
                           zip(starts[at: at + BLOCK].tolist(), ends[at: at + BLOCK].tolist())], "<u8")
        counts += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The id and ``fp`` (the fingerprint as a bigint) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle) for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(values, pa.int64())], names=["id", "fp"])

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint")


def _dealt(fps: DataFrame) -> DataFrame:
    """Fingerprints spread over as many tasks as a shuffle has.

    They are few bytes each, so Spark reads or gathers very many in one task; where each becomes 64 rows or more, to be
    counted by value, that task's table would take hundreds of megabytes.
    """
    return fps.repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")


def _signatures(fps: DataFrame) -> DataFrame:
    """Each half of a fingerprint with each of its bits left out: 64 signatures a row.

    Of two halves, one holds at most one of two differing bits, so fingerprints within
    two bits share the signature that leaves this bit out.
    """
    half = F.when(F.col("bit") < 32, F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned("fp", 32))
    without = half.bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit % 32)")))
    return (_dealt(fps).select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
            .select("fp", "bit", F.expr("shiftleft(cast(bit as bigint), 32)").bitwiseOR(without).alias("signature")))


def similar_fingerprints(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` (0 to 2) bits.

    Fingerprints that share a signature are joined and verified. Where a signature is
    shared by over ``CROWDED`` fingerprints, as in large groups of near copies, these
    are not compared pair by pair: each lists itself and its 64 one-bit neighbours, and
    all that list the same value, hence are within two bits, get an edge to the
    smallest. Either way no link is lost, though not every link is an edge of its own.

    A fingerprint has 64 signatures and 65 neighbours, which Spark's size estimates leave out. The joins
    are therefore told to merge; else all signatures may be gathered in the driver to be broadcast.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    signatures = _signatures(fps)
    sizes = signatures.groupBy("signature").agg(F.count("*").alias("size")).filter("size > 1")
    shared = saved(signatures.join(sizes.hint("merge"), "signature"), "signatures")

    few = shared.filter(F.col("size") <= CROWDED)
    a, b = few.select("signature", "bit", F.col("fp").alias("a")), few.select("signature", F.col("fp").alias("b"))
    differ = F.expr("a ^ b")
    own_half = F.when(F.col("bit") < 32, differ.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned(differ, 32))
    # Equal halves share 32 signatures; one of them is enough to report the pair.
    pairs = a.join(b.hint("merge"), (a["signature"] == b["signature"]) & (F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits)
                   & ((own_half != 0) | (F.col("bit") % 32 == 0))).select("a", "b")

    many = _dealt(shared.filter(F.col("size") > CROWDED).select("fp").distinct())
    if max_bits < 2:
        # Within one bit: the two fingerprints agree once the differing bit is cleared.
        near = many.select("fp", F.posexplode(F.expr("transform(sequence(0, 63), i -> fp & ~shiftleft(1L, i))")).alias("bit", "near"))
        near = near.filter(F.lit(max_bits) > 0)
    else:
        near = many.select("fp", F.lit(0).alias("bit"), F.explode(F.expr(
            "concat(array(fp), transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i)))")).alias("near"))
    smallest = near.groupBy("bit", "near").agg(F.min("fp").alias("least"), F.count("*").alias("size")).filter("size > 1")
    return pairs.union(near.join(smallest.hint("merge"), ["bit", "near"]).filter("fp <> least").select("fp", "least").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable. Null, empty and blank texts have the
    fingerprint zero and form one group with whatever is near it. Rows with a null id
    get the group of their fingerprint too, but never name one. Equal fingerprints are
    collapsed first, so copies cost one row each.
    """
    fps = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = saved(fps.groupBy("fp").agg(F.min("id").alias("least")), "classes")
    groups = connected_components(similar_fingerprints(classes.select("fp"), max_bits))
    merged = classes.join(groups.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("group"))
    named = merged.groupBy("group").agg(F.min("least").alias("component_id"))
    return (fps.join(merged.join(named.hint("merge"), "group").select("fp", "component_id").hint("merge"), "fp")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
