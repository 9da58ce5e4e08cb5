"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of the stored
tables, and returns the documents it keeps in the columns it was given; the last returns
the pieces of the packed sequences. Ids may be missing or repeated, and further columns may have any names.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridworks.llm import language, packing, passages, queries, simhash
from gridworks.llm.storage import saved
from gridworks.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Documents written in one of ``languages``, by default in any; those without letters go.

    What counts is the language predicted from the text, learned from the documents that name theirs;
    documents that name none get the predicted one. If no document names a language, none
    can be told apart, and all with letters stay.
    """
    model = language.learn(docs.filter(F.col("lang") != language.UNKNOWN))
    if not model["groups"][""]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    row = F.struct(*docs.columns).alias("doc")
    found = docs.select(row, language.predicted(model, F.col("text"))["lang_pred"].alias("found")).filter(F.col("found") != language.UNKNOWN)
    wanted = found if languages is None else found.filter(F.col("found").isin(*languages))
    return wanted.select(*[F.coalesce("doc.lang", "found").alias(c) if c == "lang" else F.col(f"doc.{c}") for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, or one without an id if none has any.

    Rows are told apart by id and text; of rows equal in both, one stays. The joins merge, here and in
    ``without_repeats``, so no table with a row for each document passes through the driver.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash")).alias("key"))
    firsts = simhash.near_duplicates(keyed, "key", "doc.text").filter("key = component_id").select("key")
    return keyed.join(firsts.hint("merge"), "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def _with_own_keys(docs: DataFrame) -> DataFrame:
    """``doc``, its ``text`` and ``key``: the id, or where it is missing or shared by several texts a number above all usual ids, made from the text."""
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text", own.alias("own"))
    repeated = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id", F.lit(True).alias("repeated"))
    if repeated.isEmpty():
        return rows.select("doc", "text", F.coalesce("doc_id", "own").alias("key"))
    return rows.join(repeated.hint("merge"), "doc_id", "left").select(
        "doc", "text", F.when(F.col("repeated"), F.col("own")).otherwise(F.coalesce("doc_id", "own")).alias("key"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go."""
    keyed = _with_own_keys(docs)
    found = keyed.join(passages.repeats_by_document(keyed, "key").hint("merge"), "key", "left").withColumn("left", passages.stripped("text", "ranges"))
    text = F.when(F.col("left.n_removed") > 0, F.col("left.kept")).otherwise(F.col("text"))
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.filter("left.n_removed = 0 or left.n_removed < left.n_words").select(
        *[changed.get(c, F.col(f"doc.{c}")).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens."""
    return packing.pack(docs, queries.tokenizer_definition())


STAGES = [("language", identified), ("near duplicates", distinct_documents), ("repeated passages", without_repeats), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each to what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
