"""Predict the language of documents in two steps: the language family, then the language.

Features are counts of hashed letter triples over the whole text. One-versus-one linear support
vector machines choose among families, and others among the languages of a family, where
neighbours differ least. They are trained on a bounded sample of labelled documents.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from takerflow.llm.corpus import bound_batches, release_memory, table, unused_name

FEATURES = 4096
#: Labelled documents to learn from, over all languages; those with the smallest hashes are taken.
TRAINING_DOCUMENTS = 6000
UNKNOWN = "und"

#: Language codes by family; a code listed nowhere is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "turkic": "tr az kk ky uz tk tt",
    "uralic": "fi et hu",
    "indic": "hi ur bn pa gu mr ne si",
    "semitic": "ar he mt am",
}
#: Bytes once A-Z are lower-case, with everything ASCII that is not a letter as a space.
LETTERS_ONLY = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))

PREDICTION = T.StructType().add("lang", "string").add("score", "double")


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def features(text: str) -> np.ndarray:
    """Unit-length vector of the square roots of hashed letter-triple counts."""
    letters = f" {text} ".encode().lower().translate(LETTERS_ONLY)
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    triples = (b[:-2] * np.uint32(961) + b[1:-1] * np.uint32(31) + b[2:]) * np.uint32(2654435761)
    counts = np.sqrt(np.bincount(triples >> np.uint32(20), minlength=FEATURES))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def train(x: np.ndarray, positive: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by accelerated descent."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        following = ahead - 0.4 * (decay * ahead - 2 * (x.T @ (weight * sign * slack)))
        ahead = following + step / (step + 3) * (following - w)
        w = following
    return w


class OneVersusOne:
    """Linear machines for every pair of labels; the label with the greatest sum of margins wins."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.labels = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.labels)), 2))
        machines = []
        for a, b in self.pairs:
            own = (labels == self.labels[a]) | (labels == self.labels[b])
            machines.append(train(x if own.all() else x[own], labels[own] == self.labels[a]))
        self.machines = np.array(machines, np.float32).reshape(-1, x.shape[1])

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The winner and its smallest margin against another label, as a score from 0 to 1."""
        margins = np.full((len(self.labels), len(self.labels)), np.inf)
        for (a, b), margin in zip(self.pairs, self.machines @ x, strict=True):
            margins[a, b], margins[b, a] = margin, -margin
        best = int(np.argmax(np.clip(margins, -1, 1).sum(axis=1)))
        least = float(margins[best].min())
        return self.labels[best], float(1 / (1 + np.exp(-4 * least))) if self.pairs else 1.0


class LanguageModel:
    """A classifier of families, and one of languages within each family."""

    def __init__(self, languages: np.ndarray, x: np.ndarray):
        self.families, self.languages = None, {}
        if not len(languages):
            return
        families = np.array([family_of(language) for language in languages])
        self.families = OneVersusOne(x, families)
        for family in self.families.labels:
            own = families == family
            self.languages[family] = OneVersusOne(x if own.all() else x[own], languages[own])

    def predict(self, text: str | None) -> tuple[str, float]:
        if self.families is None or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = features(text)
        family, family_score = self.families.predict(x)
        language, score = self.languages[family].predict(x)
        return language, min(family_score, score)


@F.arrow_udf(T.BinaryType())
def packed_features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t).astype("<f2").tobytes() for t in texts.to_pylist()], pa.binary())


def training_rows(docs: DataFrame, sample: int, text: str = "text", label: str = "lang") -> DataFrame:
    """lang and text of an equal number of labelled rows per language, at least one of each.

    They are the rows with the smallest hashes. Hashes are evenly spread, so a bound by the number of
    rows leaves little more than the wanted ones to sort.
    """
    labelled = docs.select(
        F.col(label).alias("lang"), F.col(text).alias("text"), F.xxhash64("doc_id", text).alias("order")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").count().collect()
    each = max(1, sample // max(1, len(counts)))
    shares = [(r["lang"], (2 * each + 50) / r["count"]) for r in counts]
    bounds = [(lang, int(share * 2**64) - 2**63 if share < 1 else 2**63 - 1) for lang, share in shares]
    bounded = labelled.join(
        F.broadcast(docs.sparkSession.createDataFrame(bounds, "lang string, bound long")), "lang"
    ).where("order <= bound")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    return bounded.withColumn("place", place).where(F.col("place") <= each).select("lang", "text")


def learn_languages(
    docs: DataFrame, sample: int = TRAINING_DOCUMENTS, text: str = "text", label: str = "lang"
) -> LanguageModel:
    """Learn from about ``sample`` of the rows that have a label and a text with a letter.

    Each language gives an equal number where it has as many. Without labelled rows, the model
    predicts nothing.
    """
    rows = training_rows(docs, sample, text, label).select("lang", packed_features("text").alias("x"))
    found = sorted(rows.collect())
    languages = np.array([row["lang"] for row in found])
    x = np.array([np.frombuffer(row["x"], "<f2") for row in found], np.float32)
    del found
    model = LanguageModel(languages, x)
    del x
    release_memory()
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Language and score of a text column, as a struct; ``und`` for texts without a letter."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(texts: pa.Array) -> pa.Array:
        pairs = [shared.value.predict(text) for text in texts.to_pylist()]
        columns = [pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs])]
        return pa.StructArray.from_arrays(
            [columns[0], columns[1].cast(pa.float64())], ["lang", "score"]
        )

    # Spark repeats a deterministic function below a filter on its result.
    return F.arrow_udf(predicted, PREDICTION).asNondeterministic()(text)


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Set every row's lang to the predicted one and drop rows without a recognisable language.

    Null texts and texts without a letter go; repeated rows and other columns stay. If no row has a
    label to learn from, all texts with a letter stay as they are.
    """
    model = learn_languages(docs)
    if model.families is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = unused_name(docs, "predicted")
    return (
        docs.withColumn(name, predict_languages(docs, model))
        .where(F.col(name)["lang"] != UNKNOWN)
        .withColumn("lang", F.col(name)["lang"])
        .drop(name)
    )


def language_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of the learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    predicted = docs.withColumn("_predicted", predict_languages(docs, model))
    return predicted.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("_predicted.lang").alias("lang_pred"),
        F.col("_predicted.score").alias("score"),
    )
