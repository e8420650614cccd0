"""Exact deduplication of new batches against immutable snapshots.

A snapshot keeps one row for each distinct text, and a static binary-fuse filter
(about nine bits a text) for each bucket of digests. A new batch is first grouped
by itself. Its distinct digests then meet the filters, bucket by bucket; only
those that a filter lets through are joined with the snapshot's rows, and the
bytes of both texts are compared before they count as equal.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm.common import DOCUMENTS, stored

# Distinct texts for each filter; a filter of this size is built and held in a few MB.
FILTER_KEYS = 200_000


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """The 64-bit finaliser of MurmurHash3 over seeded keys."""
    x = keys.view(np.uint64) + np.uint64(seed)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def _cells(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three cells of each hash, in three segments that follow one another."""
    first = (hashes >> np.uint64(32)) * np.uint64(segments * segment) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = first + np.uint64(segment) ^ hashes >> np.uint64(18) & mask
    third = first + np.uint64(2 * segment) ^ hashes & mask
    return np.stack([first, second, third]).astype(np.int64)


def _print(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(32)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """Build a three-wise binary-fuse filter: seed, segment length, segments, cells."""
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    length = (segments + 2) * segment
    for seed in range(1, 200):
        hashes = _mixed(keys, seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        cells = _cells(hashes, segment, segments)
        uses = np.bincount(cells.ravel(), minlength=length)
        # The sum of the keys' numbers names the key where only one is left.
        names = np.bincount(cells.ravel(), np.tile(np.arange(n, dtype=float), 3), length)
        layers, left = [], n
        while left:
            single = np.flatnonzero(uses == 1)
            if not len(single):
                break
            peeled, at = np.unique(names[single].astype(np.int64), return_index=True)
            layers.append((peeled, single[at]))
            gone = cells[:, peeled].ravel()
            uses -= np.bincount(gone, minlength=length)
            names -= np.bincount(gone, np.tile(peeled.astype(float), 3), length)
            left -= len(peeled)
        if not left:
            table = np.zeros(length, np.uint8)
            for peeled, own in reversed(layers):
                a, b, c = (table[cells[i, peeled]] for i in range(3))
                table[own] = _print(hashes[peeled]) ^ a ^ b ^ c
            return seed, segment, segments, table.tobytes()
    raise RuntimeError("no seed gave a filter")


def in_filter(keys: np.ndarray, seed: int, segment: int, segments: int, cells: bytes) -> np.ndarray:
    """Whether each key may be in the filter: always for its own keys, else for 1 in 256."""
    hashes = _mixed(keys, seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    a, b, c = np.frombuffer(cells, np.uint8)[_cells(hashes, segment, segments)]
    return a ^ b ^ c == _print(hashes)


def normalized(text_col: str = "text"):
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def text_groups(digests: DataFrame) -> DataFrame:
    """One row for each distinct digest: the row with the smallest id and the number of documents.

    Rows without an id come last; of rows with the same id, the smallest ``row`` is taken.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    groups = digests.groupBy("digest").agg(first, F.count("*").alias("n"))
    return groups.select(
        "digest", F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("first_row"), "n", F.xxhash64("digest").alias("key")
    )


def numbered(docs: DataFrame) -> DataFrame:
    """Store ``docs`` with a number for each row in ``row``, which tells apart rows with equal or no ids."""
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), "rows")


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """A binary-fuse filter for each of the snapshot's buckets of digests."""

    def build(table: pa.Table) -> pa.Table:
        seed, segment, segments, cells = build_filter(table["key"].to_numpy())
        row = {"bucket": table["bucket"][0].as_py(), "seed": seed, "segment": segment, "segments": segments, "cells": cells}
        return pa.Table.from_pylist([row], pa.schema(
            [("bucket", pa.int64()), ("seed", pa.int64()), ("segment", pa.int64()), ("segments", pa.int64()), ("cells", pa.binary())]
        ))

    keys = groups.select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key")
    return keys.groupBy("bucket").applyInArrow(
        build, "bucket long, seed long, segment long, segments long, cells binary"
    )


def maybe_seen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The rows of ``groups`` that the snapshot's filters let through."""

    def probe(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows = rows.drop_columns("bucket")
        if not found.num_rows:
            return rows.slice(0, 0)
        f = found.to_pylist()[0]
        hit = in_filter(rows["key"].to_numpy(), f["seed"], f["segment"], f["segments"], f["cells"])
        return rows.filter(pa.array(hit))

    keyed = groups.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(probe, groups.schema)


def same_bytes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the pairs ``(first_id, old_id)`` whose normalised texts are equal."""
    wanted = pairs.select("first_id", F.explode(F.array("first_id", "old_id")).alias("doc_id"))
    texts = docs.join(wanted, "doc_id").select("first_id", normalized().alias("text"))
    equal = texts.groupBy("first_id").agg((F.min("text") == F.max("text")).alias("equal"))
    return pairs.join(equal.where("equal"), "first_id", "left_semi")


def deduplicate_batch(
    snapshot: DataFrame, batch: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None
) -> DataFrame:
    """Group equal texts over a snapshot and a newer batch.

    Returns ``(doc_id, keep_id, group_size, digest, kept, row)`` for every row of both:
    the document that stays for its text, how many have the text, the SHA-256
    of the normalised text, and whether this row is the one that stays. The snapshot's
    smallest id stays, or the batch's where the snapshot lacks the text. Ids may be null
    or repeat: one row stays for each text, and ``keep_id`` is null if that row has no id.
    ``row_col`` names a stored column that numbers the rows of both sides; without it they
    are numbered here. Either side may be empty.
    """
    def plain(docs: DataFrame, old: bool) -> DataFrame:
        row = [F.col(row_col).alias("row")] if row_col else []
        return docs.select(
            F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.lit(old).alias("old"), *row
        )

    docs = plain(snapshot, True).union(plain(batch, False))
    if not row_col:
        docs = numbered(docs)
    digests = stored(docs.select("doc_id", "row", "old", F.unhex(F.sha2(normalized(), 256)).alias("digest")), "digests")
    old = stored(text_groups(digests.where("old")), "snapshot")
    new = stored(text_groups(digests.where("not old")), "batch")
    buckets = math.ceil(old.count() / FILTER_KEYS) or 1
    filters = stored(snapshot_filters(old, buckets), "filters")

    known = old.select("digest", F.col("first_id").alias("keep_id"), F.col("first_row").alias("old_id"), F.col("n").alias("old_n"))
    met = maybe_seen(new, filters, buckets).select("digest", F.col("first_row").alias("first_id"), "n")
    pairs = stored(met.join(known, "digest"), "matches")
    pairs = stored(same_bytes(pairs, docs.select(F.col("row").alias("doc_id"), "text")), "matches")

    from_old = old.join(pairs.select("digest", F.col("n").alias("new_n")), "digest", "left").select(
        F.lit(True).alias("old"),
        "digest",
        F.col("first_id").alias("keep_id"),
        F.col("first_row").alias("keep_row"),
        (F.col("n") + F.coalesce("new_n", F.lit(0))).alias("group_size"),
    )
    from_new = new.join(pairs.select("digest", "keep_id", "old_id", "old_n"), "digest", "left").select(
        F.lit(False),
        "digest",
        F.when(F.col("old_id").isNull(), F.col("first_id")).otherwise(F.col("keep_id")),
        F.coalesce("old_id", "first_row"),
        F.col("n") + F.coalesce("old_n", F.lit(0)),
    )
    found = digests.join(from_old.union(from_new), ["old", "digest"])
    return found.select("doc_id", "keep_id", "group_size", "digest", (F.col("row") == F.col("keep_row")).alias("kept"), "row")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Group equal texts of one table: its older half is the snapshot, the rest the batch.

    Rows without an id belong to the batch.
    """
    middle = docs.agg(F.percentile_approx(id_col, 0.5)).first()[0]
    older = F.coalesce(F.col(id_col) <= F.lit(middle if middle is not None else 0), F.lit(False))
    return deduplicate_batch(docs.where(older), docs.where(~older), id_col, text_col, row_col)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which one stays for its text, and how many have it."""
    found = deduplicate(spark.read.parquet(f"{data_dir}/{DOCUMENTS}"))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
