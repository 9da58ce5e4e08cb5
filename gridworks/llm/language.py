"""Language identification: language family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridworks.llm.storage import saved, text_rows

#: Families of ISO 639-1 codes; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
#: Hashed three-byte features.
FEATURES = 1 << 12
#: Bytes of a text turned into features at once.
BLOCK = 1 << 20
UNKNOWN = "und"


def _features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of a text's letter triples, block by block.

    Everything but letters counts as a gap; triples around a gap are left out, those
    beside one mark how words begin and end.
    """
    data = np.frombuffer(b" " + text.lower().encode() + b" ", np.uint8)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    codes = np.where(letter, data, 0).astype(np.uint32)
    for at in range(0, len(codes) - 2, BLOCK):
        part = codes[at: at + BLOCK + 2]
        triples = (part[:-2] << 16 | part[1:-1] << 8 | part[2:])[part[1:-1] > 0]
        yield (triples * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def frequencies(text: str) -> np.ndarray:
    """Share of each feature among all of a text's."""
    counts = sum((np.bincount(block, minlength=FEATURES) for block in _features(text)), np.zeros(FEATURES))
    return counts / max(1, counts.sum())


def fit_svm(x: np.ndarray, positive: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, classes weighted alike).

    Accelerated gradient descent; returns the weights and, last, the intercept.
    """
    scale = 1 / np.sqrt((x ** 2).sum(1).mean())
    x = np.hstack([x * scale, np.ones((len(x), 1))])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum())
    rate = 1 / (2 * (share * (x ** 2).sum(1)).sum() + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * short))
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return np.append(weights[:-1] * scale, weights[-1])


def pairs_of(langs: list[str]) -> dict:
    """A model without weights: the families, the languages of each, and every pair of names to tell apart."""
    families = {lang: FAMILY_OF.get(lang, lang) for lang in langs}
    groups = {"": sorted(set(families.values()))}
    groups |= {family: sorted(lang for lang in langs if families[lang] == family) for family in groups[""]}
    return {"groups": groups, "pairs": [(group, a, b) for group, names in groups.items() for a, b in combinations(names, 2)],
            "weights": np.zeros((0, FEATURES + 1))}


def _fitted(rows: pa.Table) -> pa.Table:
    """Weights of one duel from its rows."""
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), "<f4").reshape(-1, FEATURES)
    weights = fit_svm(x, rows["first"].to_numpy())
    return pa.table({"duel": rows["duel"][:1], "weights": pa.array([weights.tolist()], pa.list_(pa.float64()))})


def _winner(model: dict, margins: np.ndarray, group: str) -> tuple[str, float]:
    """Most duels won, then the largest sum of margins; and the smallest margin it won or lost by."""
    duels: dict[str, list[float]] = {name: [] for name in model["groups"][group]}
    for (of, a, b), margin in zip(model["pairs"], margins.tolist()):
        if of == group:
            duels[a].append(margin)
            duels[b].append(-margin)
    best = max(duels, key=lambda name: (sum(m > 0 for m in duels[name]), sum(duels[name])))
    return best, min(duels[best], default=np.inf)


def predict(model: dict, text: str | None) -> tuple[str, float]:
    """Language and score (0 to 1) of a whole text; ``und`` and 0 if it has no letter."""
    if not has_letter(text) or not model["groups"][""]:
        return UNKNOWN, 0.0
    sums, n = np.zeros(len(model["pairs"])), 0
    for block in _features(text):
        sums += model["weights"][:, :-1].take(block, axis=1).sum(1)
        n += len(block)
    margins = sums / max(1, n) + model["weights"][:, -1]
    family, sure = _winner(model, margins, "")
    lang, surer = _winner(model, margins, family)
    return lang, float(1 / (1 + np.exp(-2 * min(sure, surer, 20.0))))


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows_per_language: int = 500) -> dict:
    """Fit the classifiers on at most ``rows_per_language`` texts of every language.

    Rows without a language or without letters teach nothing. The sample is the rows
    with the smallest hashes, the same at every run. Each pair of languages, and of families, is told apart by
    a classifier that one task fits on the sample; only the weights reach the
    driver. A table without labelled rows gives a model that knows no language.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.xxhash64(id_col, text_col).alias("key"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null")
    # A common language is thinned out by hash before its rows are ranked.
    share = F.least(F.lit(1.0), F.lit(4.0 * rows_per_language) / F.col("count"))
    thin = rows.join(F.broadcast(rows.groupBy("lang").count()), "lang").filter(
        (F.col("key") / 2.0 ** 64 + 0.5 <= share) & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy("key")
    sample = thin.dropDuplicates(["lang", "key"]).withColumn("n", F.row_number().over(order)).filter(F.col("n") <= rows_per_language)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [frequencies(text.as_py()).astype("<f4").tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["lang"], pa.array(vectors, pa.binary())], names=["key", "lang", "x"])

    found = saved(sample.select("key", "lang", "text").mapInArrow(features, "key bigint, lang string, x binary"), "language-sample")
    model = pairs_of([r["lang"] for r in found.select("lang").distinct().collect()])
    sides = [(i, lang, name == a) for i, (group, a, b) in enumerate(model["pairs"]) for name in (a, b)
             for lang in ([name] if group else model["groups"][name])]
    if sides:
        rows = found.join(spark.createDataFrame(sides, "duel int, lang string, first boolean"), "lang").select("duel", "first", "x")
        fitted = rows.groupBy("duel").applyInArrow(_fitted, "duel int, weights array<double>").orderBy("duel").collect()
        model["weights"] = np.array([r["weights"] for r in fitted])
    return model


def predicted(model: dict, text: Column) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct; nothing but the text is looked at."""
    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([predict(model, text) for text in texts], columns=["lang_pred", "score"])

    return run(text)


def identify(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` for the whole text of every row.

    Null texts and texts without a letter are ``und`` with score 0; repeated rows are judged alike.
    """
    return text_rows(docs, id_col, text_col).select(F.col("id").alias(id_col), predicted(model, F.col("text")).alias("found")).select(
        id_col, "found.lang_pred", "found.score")
