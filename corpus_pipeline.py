"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept, with their columns, and
returns the same columns; the last one returns where each document's tokens go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm import exact_dedup, language, packing, simhash, substring_dedup
from roadsense.llm.common import DOCUMENTS, stored


def _carried(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all other columns in ``carried``, where no operator's names clash with theirs."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("carried"))


def _columns(names: list[str], carried: str = "carried") -> dict[str, Column]:
    """The documents' columns, taken out of what ``_carried`` made."""
    return {c: (F.col(c) if c in ("doc_id", "text") else F.col(f"{carried}.`{c}`")).alias(c) for c in names}


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    Where no row has a label to learn from, all other texts stay as well.
    """
    model = language.train(docs.where(~language.held_out() & (F.col("lang") != language.UNKNOWN)))
    if model is None:
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = language.predict(_carried(docs), model, whole_rows=True)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*_columns(docs.columns).values())


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of those with equal texts, and see that each has an id of its own.

    Later stages tell documents apart by ``doc_id``. A row without one, or with one that a
    row with another text has too, gets a new id: a hash of its text.
    """
    rows = exact_dedup.numbered(_carried(docs))
    kept = stored(exact_dedup.deduplicate(rows, row_col="row").where("kept").select("row", "doc_id", "digest"), "kept")
    owners = kept.where("doc_id is not null").groupBy("doc_id").agg(F.min("row").alias("row"))
    new_id = F.shiftrightunsigned(F.xxhash64("digest"), 1)
    ids = kept.select("row", "digest").join(owners, "row", "left").select("row", F.coalesce("doc_id", new_id).alias("doc_id"))
    return rows.drop("doc_id").join(ids, "row").select(*_columns(docs.columns).values())


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    The ids to drop are stored first: they are few, so Spark sees from their size whether
    it can take them to the documents instead of shuffling all texts.
    """
    dropped = stored(simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def fresh_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; drop documents of which nothing is left.

    Documents without a repeated passage keep their text as it is. ``n_chars``, where
    there is such a column, follows the text.
    """
    found = substring_dedup.remove_repeated(_carried(docs), keep_spacing=True).where("n_removed < n_words or n_words = 0")
    columns = _columns(docs.columns, "rest.carried")
    if "n_chars" in columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
        columns["n_chars"] = F.coalesce(n_chars, columns["n_chars"]).alias("n_chars")
    return found.select(*columns.values())


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack(docs, packing.tokenizer_definition())


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("repeated passages", fresh_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/{DOCUMENTS}")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
