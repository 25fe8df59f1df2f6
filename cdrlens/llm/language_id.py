"""Language identification with string kernels.

Two texts are alike when they share many n-grams of one to three bytes; only presence counts, not
frequency. A sample of texts serves as landmarks (Nystroem's method), so that a text is
described by its kernel values with them, and one ridge regression for each language scores the
description. All scores of a batch come from two matrix products.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdrlens.llm.storage import text_batches

MAX_GRAM = 3
LANDMARKS = 128
RIDGE = 0.1
SAMPLE_PER_LANGUAGE = 200
SAMPLE_MAX_BYTES = 20_000
ROWS_AT_ONCE = 256
UNDETERMINED = "und"


def grams(text: bytes) -> np.ndarray:
    """The codes of all n-grams of a whole text, repeats included, with white space and digits as one blank."""
    data = np.frombuffer(re.sub(rb"[\x00-\x40]+", b" ", text.lower()), dtype=np.uint8).astype(np.int32)
    codes = [data]
    for _ in range(1, MAX_GRAM):
        codes.append((codes[-1][:-1] << 8) | data[len(codes) :])
    return np.concatenate(codes)


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` are the n-grams in use, ``landmarks`` their presence in each landmark, ``weights`` the regressions."""

    languages: list[str]
    codes: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def presence(self, texts: list[bytes]) -> np.ndarray:
        """One row of n-gram presence for each text, divided by the root of the number of its different n-grams."""
        last = np.empty(1 << (8 * MAX_GRAM), dtype=np.int32)
        rows = np.empty((len(texts), len(self.codes)), dtype=np.float32)
        for row, text in zip(rows, texts):
            found = grams(text)
            place = np.arange(len(found), dtype=np.int32)
            last[self.codes] = -1
            last[found] = place
            # Each different n-gram is counted at its last place.
            row[:] = (last[self.codes] >= 0) / np.sqrt(max(np.count_nonzero(last[found] == place), 1))
        return rows

    def kernel(self, texts: list[bytes]) -> np.ndarray:
        """The kernel value of each text with each landmark: the n-grams they share, relative to those they have."""
        parts = [self.presence(texts[i : i + ROWS_AT_ONCE]) @ self.landmarks.T for i in range(0, len(texts), ROWS_AT_ONCE)]
        return np.concatenate(parts)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """A score for each text and language; 1 for the language's own texts and -1 for others, ideally."""
        return self.kernel(texts) @ self.weights


def fit_model(texts: list[bytes], languages: list[str]) -> LanguageModel | None:
    """Train on whole texts of known languages; None without any text.

    All n-grams of the landmarks are in use. No other one can be shared with a landmark, so kernel
    values are exact.
    """
    names = sorted(set(languages))
    if not names:
        return None
    chosen = [texts[i] for i in np.linspace(0, len(texts) - 1, min(LANDMARKS, len(texts))).astype(int)]
    codes = np.unique(np.concatenate([np.unique(grams(text)) for text in chosen]))
    bare = LanguageModel(names, codes, np.empty((0, len(codes))), np.empty((0, len(names))))
    model = LanguageModel(names, codes, bare.presence(chosen), bare.weights)
    values, vectors = np.linalg.eigh(model.kernel(chosen).astype(np.float64))
    useful = values > 1e-6 * values.max()
    root = vectors[:, useful] / np.sqrt(values[useful])
    described = model.kernel(texts) @ root
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    weights = np.linalg.solve(described.T @ described + RIDGE * np.eye(described.shape[1]), described.T @ target)
    return LanguageModel(names, codes, model.landmarks, (root @ weights).astype(np.float32))


def sample_texts(documents: DataFrame) -> tuple[list[bytes], list[str]]:
    """The training sample from ``doc_id``, ``text`` and ``lang``: the only texts that reach the driver.

    At most ``SAMPLE_PER_LANGUAGE`` texts of each language, chosen by a hash of their id, of at most
    ``SAMPLE_MAX_BYTES`` bytes. Of rows with one id only one is taken.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.octet_length("text") <= SAMPLE_MAX_BYTES))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id"))
    chosen = (
        usable.select("lang", "doc_id", F.xxhash64("doc_id").alias("order")).withColumn("place", place)
        .where(F.col("place") <= SAMPLE_PER_LANGUAGE).select("doc_id").distinct()
    )
    single = usable.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", "lang")).alias("row"))
    rows = single.orderBy(F.xxhash64("doc_id"), "doc_id").select("row.*").collect()
    return [row["text"].encode() for row in rows], [row["lang"] for row in rows]


def language(text: str | Column, model: LanguageModel | None) -> Column:
    """A struct of each whole text's ``lang_pred`` and its ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is every text without a model.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        model = shared.value
        labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        lettered = [i for i, text in enumerate(texts) if model and any(map(str.isalpha, text.as_py() or ""))]
        for start in range(0, len(lettered), ROWS_AT_ONCE):
            at = lettered[start : start + ROWS_AT_ONCE]
            found = model.scores([texts[i].as_py().encode() for i in at])
            for i, best in zip(at, found.argmax(axis=1)):
                labels[i] = model.languages[best]
            scores[at] = np.clip((found.max(axis=1) + 1) / 2, 0, 1)
        return pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predicted.asNondeterministic()(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that has seen none of the held-out third."""
    text_batches(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out)
    model = fit_model(*sample_texts(documents.where(~F.col("held_out") & F.col("doc_id").isNotNull())))
    return documents.select("doc_id", "held_out", language("text", model).alias("result")).select("doc_id", "held_out", "result.*")
