"""License notices in documents, found with MinHash over overlapping windows.

Texts become arrays of five-word shingle hashes. A window is two shingles, and a new
one starts at each shingle, so each lies in two windows. For each of ``BANDS`` bands of
one row, a window's MinHash is the shingle whose hash is nearest to a random number.
A window that holds one shingle of a notice shares a band with it with a probability of
at least 1 - (1/2)**10, or 99.9%; longer notices are surer still. What is retrieved is
then verified by the exact share of the notice's shingles in the text around it.

Everything runs as SQL expressions within a scan of the documents, without a shuffle.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm.common import DOCUMENTS
from roadsense.llm.license_texts import NOTICES

SHINGLE_WORDS = 5
WINDOW = 2
BANDS = 10
CONTAINMENT = 0.8
_rng = random.Random(11)
POINTS = [_rng.getrandbits(63) for _ in range(BANDS)]


def shingles(text: Column) -> Column:
    """Hashes of the text's five-word shingles, in order; words are letters and digits."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    return F.transform(
        F.array(words),  # named once, so that the words are not split again for every shingle
        lambda w: F.when(
            F.size(w) >= SHINGLE_WORDS,
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))),
                lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )[0]


def band(hashes: Column, start: Column, point: int) -> Column:
    """MinHash of the window at ``start``: the least distance, by XOR, to ``point``."""
    return F.least(*(F.get(hashes, start + k).bitwiseXOR(F.lit(point)) for k in range(WINDOW)))


def window_starts(hashes: Column) -> Column:
    return F.when(F.size(hashes) > 0, F.sequence(F.lit(0), F.size(hashes) - 1))


def notice_index(spark: SparkSession, notices=NOTICES) -> tuple[list[tuple[str, list[int]]], list[set[int]]]:
    """Each notice's shingles, and for each band the MinHashes of all notices' windows."""
    texts = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.lit(t).alias("text")) for n, t in notices))).alias("notice")
    rows = spark.range(1).select(texts).select("notice.name", shingles(F.col("notice.text")).alias("hashes"))

    def minima(point: int) -> Column:
        return F.transform(window_starts(F.col("hashes")), lambda start: band(F.col("hashes"), start, point))

    bands = F.array(*map(minima, POINTS))
    found = rows.select("name", "hashes", bands.alias("bands")).collect()
    if any(not r["hashes"] for r in found):
        raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words")
    return [(r["name"], r["hashes"]) for r in found], [{x for r in found for x in r["bands"][k]} for k in range(BANDS)]


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices=NOTICES) -> DataFrame:
    """Return ``(doc_id, licenses, windows)`` for every document.

    ``licenses`` has the sorted identifiers of the notices that agree most with the text
    around a retrieved window, of those with at least 80% of their shingles there and one in the
    window itself; ``windows`` is the number of windows retrieved. Null texts and texts of fewer than five words have none.
    """
    index, members = notice_index(docs.sparkSession, notices)
    hashes = F.col("hashes")

    def retrieved(start: Column) -> Column:
        return reduce(lambda a, b: a | b, (band(hashes, start, p).isin(*m) for p, m in zip(POINTS, members)))

    def verified(start: Column) -> Column:
        window = F.slice(hashes, start + 1, WINDOW)

        def agreement(own: list[int]) -> Column:
            """Shingles of the notice that the text has, less those it lacks; null below the wanted share."""
            notice, n = F.array(*map(F.lit, own)), len(set(own))
            near = F.slice(hashes, F.greatest(start + 1 - len(own), F.lit(1)), 2 * len(own) + WINDOW)
            held = F.transform(F.array(F.size(F.array_intersect(near, notice))), lambda k: F.when(k >= CONTAINMENT * n, 2 * k - n))[0]
            return F.when(F.arrays_overlap(window, notice), held)

        found = F.array(*(F.struct(agreement(own).alias("agreement"), F.lit(name).alias("name")) for name, own in index))
        # Licenses share sentences, and versions of one differ in a word: only the notices that agree most count.
        return F.transform(
            F.array(found),
            lambda all_: F.transform(F.filter(all_, lambda s: s["agreement"] == F.array_max(all_["agreement"])), lambda s: s["name"]),
        )[0]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), shingles(F.col(text_col)).alias("hashes"))
    rows = rows.select("doc_id", "hashes", F.coalesce(F.filter(window_starts(hashes), retrieved), F.array().cast("array<int>")).alias("starts"))
    names = F.array_sort(F.array_distinct(F.flatten(F.transform("starts", verified))))
    return rows.select("doc_id", names.alias("licenses"), F.size("starts").alias("windows"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return find_licenses(spark.read.parquet(f"{data_dir}/{DOCUMENTS}"))
