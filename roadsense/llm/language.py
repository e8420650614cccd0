"""Language identification with string kernels.

Two texts are as alike as the share of character n-grams of one to three letters
that both contain: the blended-spectrum presence kernel, scaled to 1 for equal
sets. Landmark texts span its Nystroem approximation, in which one ridge
regression for each language is fitted against all others. Whole batches of texts
are scored with two matrix products: texts by landmarks, then landmarks by languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from roadsense.llm.common import DOCUMENTS, sliced

UNKNOWN = "und"
NGRAMS = 3
# N-grams are hashed to this many columns, a power of two.
COLUMNS = 1 << 15
# About so many labelled texts are used for fitting, as many of each language.
TRAINING_TEXTS = 4000
LANDMARKS = 256
RIDGE = 1e-3
SCORED_AT_ONCE = 128


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams the lower-cased text contains."""
    row = np.zeros(COLUMNS, bool)
    shift = np.uint32(32 - COLUMNS.bit_length() + 1)
    text = text.lower()
    for at in range(0, len(text), 1 << 20):
        codes = np.frombuffer(text[at : at + (1 << 20) + NGRAMS - 1].encode("utf-32-le"), np.uint32)
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for n in range(1, min(NGRAMS, len(codes)) + 1):
            hashes = (hashes[:-1] + codes[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> np.uint32(15)
            row[hashes * np.uint32(0x85EBCA77) >> shift] = True
    return row


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Presence kernel between the rows of two 0/1 matrices of float32."""
    sizes = np.sqrt(np.outer(a.sum(axis=1), b.sum(axis=1)))
    return a @ b.T / np.maximum(sizes, 1)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # packed bits, one row for each landmark
    weights: np.ndarray  # landmarks by languages
    base: np.ndarray  # each language's share of the training texts


def fit_kernel(languages: list[str], rows: np.ndarray) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on packed presence rows."""
    names, label = np.unique(np.array(languages, dtype=object), return_inverse=True)
    # Landmarks are taken in turn from every language.
    turn = np.zeros(len(label), np.int64)
    for k in range(len(names)):
        turn[label == k] = np.arange(np.sum(label == k))
    chosen = rows[np.lexsort((label, turn))[:LANDMARKS]]
    points = np.unpackbits(chosen, axis=1).astype(np.float32)
    near = np.concatenate(
        [kernel(np.unpackbits(rows[i : i + 256], axis=1).astype(np.float32), points) for i in range(0, len(rows), 256)]
    ).astype(float)
    value, vector = np.linalg.eigh(kernel(points, points).astype(float))
    kept = value > 1e-6 * value.max()
    whiten = vector[:, kept] / np.sqrt(value[kept])
    features = near @ whiten
    target = np.eye(len(names))[label]
    base = target.mean(axis=0)
    gram = features.T @ features + RIDGE * len(rows) * np.eye(features.shape[1])
    weights = whiten @ np.linalg.solve(gram, features.T @ (target - base))
    return LanguageModel(names.tolist(), chosen, weights.astype(np.float32), base.astype(np.float32))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel | None:
    """Fit a model on a sample of the labelled texts; None if there are none.

    The sample has about ``TRAINING_TEXTS`` texts, evenly from all languages, chosen
    by a hash of the id. Tasks turn whole texts into fixed-size rows, and only those
    rows reach the driver.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, TRAINING_TEXTS / len(counts) / n)))
    chance = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53))

    def rows(batches):
        for batch in sliced(batches):
            bits = [np.packbits(presence(t)).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(bits, pa.binary())], ["lang", "bits"])

    # With few texts a hash may pass over a whole language, so all of a small language are taken.
    sample = labelled.where((chance < share[F.col("lang")]) | (share[F.col("lang")] > 0.2)).select("text", "lang")
    found = sample.mapInArrow(rows, "lang string, bits binary").toArrow().sort_by([("lang", "ascending"), ("bits", "ascending")])
    bits = np.frombuffer(b"".join(found["bits"].to_pylist()), np.uint8).reshape(-1, COLUMNS // 8)
    return fit_kernel(found["lang"].to_pylist(), bits)


def predict(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text", whole_rows: bool = False
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every document from its whole text alone.

    ``score`` is the winning regression's value, held between 0 and 1. Texts that
    are null or have no letter, and all texts without a model, get ``und`` and 0.
    With ``whole_rows`` the text and all other columns follow ``doc_id``.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)] if whole_rows else []
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *others)
    carried = rows.columns if whole_rows else ["doc_id"]
    schema = StructType(rows.select(*carried).schema.fields).add("lang_pred", StringType()).add("score", DoubleType())

    def run(batches):
        points = weights = None
        for batch in sliced(batches, SCORED_AT_ONCE):
            texts = batch.column(1).to_pylist()
            langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model else []
            if known:
                if points is None:
                    points = np.unpackbits(model.landmarks, axis=1).astype(np.float32)
                    weights = model.weights
                rows = np.stack([presence(texts[i]) for i in known]).astype(np.float32)
                values = kernel(rows, points) @ weights + model.base
                for i, best, value in zip(known, values.argmax(axis=1), values.max(axis=1)):
                    langs[i], scores[i] = model.languages[best], float(min(max(value, 0), 1))
            columns = [*batch.columns[: len(carried)], pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*carried, "lang_pred", "score"])

    return rows.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of the documents, which training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the model is trained on four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/{DOCUMENTS}")
    found = predict(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
