"""The operators of this package applied to the stored tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridworks.llm import bestfit, covertree, hardnegatives, language, neighbours, packing, passages, simhash, tokens, urls, warc, whitening
from gridworks.session import new_work_dir
from gridworks.sources.tables import read_table

#: Sites and sections allowed or blocked by default.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
VOCABULARY = "word_bpe_49k.json"


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return tokens.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the default url rules allow or block."""
    return urls.filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    found = neighbours.nearest(read_table(spark, sf_dir, "embeddings"), "id % 100 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def held_out() -> F.Column:
    """True for the quarter of documents that no language model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.learn(docs.filter(~F.coalesce(held_out(), F.lit(True))))
    return language.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label."""
    return covertree.near_duplicates(read_table(spark, sf_dir, "embeddings"))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words without passages of 50 words that an earlier document has."""
    kept = passages.remove_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a web archive in the shared folder and read its records back."""
    path = new_work_dir(spark, "archive")
    warc.write_archive(read_table(spark, sf_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    definition = tokenizer_definition()
    decoded = tokens.decode(tokens.encode(read_table(spark, sf_dir, "documents"), definition), definition, to="decoded")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_definition())


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with the labels of every seventh moved to the next one."""
    rows = read_table(spark, sf_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hardnegatives.mine(rows.select("vec_id", "embedding", moved.alias("label")), "id % 50 = 0")


def tightly_packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as best-fit packing finds."""
    return bestfit.pack(read_table(spark, sf_dir, "documents"), tokenizer_definition())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's four leading components at unit variance. ``deviation`` is null where it exceeds a bigint."""
    found = whitening.whiten(read_table(spark, sf_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
