"""Selection of documents that resemble a target collection.

Each run of words is hashed to a bucket by its CRC. A bucket's gain is the logarithm of
how much more often the target has it than the corpus, and a document's weight is the
sum of gains over its runs. Documents are drawn without replacement in proportion to
their importance by adding Gumbel noise, which follows from the id alone, and taking the
highest sums.

A text is scanned once, with one running CRC after each word. The CRC of any run of words
then follows from two of them: shifting the one before the run by the run's length and
cancelling it, both in arithmetic over GF(2), leaves the CRC of the run itself.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm.common import DOCUMENTS, sliced, split_words, stored
from roadsense.operators.ranking import row_index

BENCHMARK = "benchmark.parquet"
MAX_WORDS = 1
BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
# Words whose CRCs are worked out at once.
WORDS_AT_ONCE = 200_000

LOWER_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
SPACE = 0x20


def _shifts() -> np.ndarray:
    """``[k, j, byte]``: what byte j of a CRC becomes when 2**k zero bytes follow."""
    one_byte = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    values = np.arange(256, dtype=np.uint32)
    step = np.stack([one_byte, *(values << np.uint32(8 * j) >> np.uint32(8) for j in (1, 2, 3))])
    out = [step]
    while len(out) < 32:
        out.append(_through(out[-1], out[-1]))
    return np.stack(out)


def _through(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    found = step[0][crc & np.uint32(255)]
    for j in (1, 2, 3):
        found = found ^ step[j][crc >> np.uint32(8 * j) & np.uint32(255)]
    return found


SHIFTS = _shifts()


def shifted(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """CRCs after so many further zero bytes, without the effect of a start value."""
    crc = crc.copy()
    for k in range(int(n_bytes.max(initial=0)).bit_length()):
        on = (n_bytes >> k & 1).astype(bool)
        crc[on] = _through(SHIFTS[k], crc[on])
    return crc


def run_crcs(words: list[bytes], most: int):
    """For each length up to ``most``: the CRCs of all runs of so many neighbouring words."""
    crc = 0
    ends = np.array([crc := crc32(word, crc32(b" ", crc)) for word in words], np.uint32)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end_at = np.cumsum(length + 1)
    before = np.r_[np.uint32(0), ends[:-1]]
    # One more byte, a space, stands between the word before and the run.
    starts = shifted(before, np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    for n in range(1, min(most, len(words)) + 1):
        first = slice(0, len(words) - n + 1)
        yield ends[n - 1 :] ^ shifted(starts[first], end_at[n - 1 :] - end_at[first] + length[first])


def feature_buckets(texts: list[bytes | None], most: int, buckets: int):
    """Yield arrays ``(text number, bucket)`` with an entry for each run of words."""

    def settled(words, rows, old):
        rows, old = np.array(rows), np.array(old)
        for n, crcs in enumerate(run_crcs(words, most), 1):
            last = slice(n - 1, None)
            own = (rows[: len(rows) - n + 1] == rows[last]) & ~old[last]
            yield rows[last][own], crcs[own] % np.uint32(buckets)

    words, rows, old = [], [], []
    for row, text in enumerate(texts):
        tail = []
        for piece in split_words(text, LOWER_WORDS):
            # Runs that reach into the next piece of a long text need the last words again.
            if len(words) >= WORDS_AT_ONCE:
                yield from settled(words, rows, old)
                words, rows, old = list(tail), [row] * len(tail), [True] * len(tail)
            words += piece
            rows += [row] * len(piece)
            old += [False] * len(piece)
            tail = (tail + piece)[-(most - 1) :] if most > 1 else []
    if words:
        yield from settled(words, rows, old)


def bucket_counts(texts: DataFrame, most: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """``(bucket, n)``: how many runs of words of a ``text`` column fall in each bucket."""

    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in sliced(batches):
            for _, found in feature_buckets(batch.column(0).to_pylist(), most, buckets):
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    return found.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, most: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log odds of each bucket, rounded down; ``buckets`` numbers in all."""
    spark = corpus.sparkSession
    every = spark.range(buckets).withColumnRenamed("id", "bucket")
    for texts, name in ((corpus, "s"), (target, "t")):
        counts = bucket_counts(texts, most, buckets).withColumnRenamed("n", name)
        every = every.join(counts, "bucket", "left")
    every = stored(every.fillna(0), "buckets")
    s_all, t_all = every.agg(F.sum("s") + buckets, F.sum("t") + buckets).first()
    s, t = (F.col(name).cast("double") + 1 for name in ("s", "t"))
    gain = F.floor(1000 * F.log(t * F.lit(float(s_all)) / (s * F.lit(float(t_all)))))
    gains = every.select("bucket", gain.alias("gain")).toArrow().sort_by("bucket")
    return gains["gain"].to_numpy()


def weights(docs: DataFrame, gains: np.ndarray, most: int = MAX_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every document."""

    def run(batches):
        for batch in sliced(batches):
            totals = np.zeros((3, batch.num_rows))
            texts = batch.column(1).to_pylist()
            for row, found in feature_buckets(texts, most, len(gains)):
                totals[1] += np.bincount(row, minlength=len(texts))
                totals[2] += np.bincount(row, gains[found], minlength=len(texts))
            totals[0] = totals[1] if most == 1 else [sum(map(len, split_words(t, LOWER_WORDS))) for t in texts]
            columns = [batch.column(0), *(pa.array(x.astype(np.int64)) for x in totals)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return plain.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    most: int = MAX_WORDS,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    percent: int = DRAWN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, the target's likes first.

    Returns ``(doc_id, n_features, weight, score, rank)`` for every document; ``rank``
    counts the drawn ones from 1 and is null for all others. Runs have up to ``most``
    words. Null and empty texts have no runs and weight 0. Ids should be unique; a
    document without an id has no score and is never drawn.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    found = weights(docs, bucket_gains(docs, target, most, buckets), most)
    able = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    found = found.withColumn("score", F.col("weight") + noise).withColumns({"able": able, "from_top": -F.col("score")})
    placed = stored(row_index(found, ["able"], ["from_top", "doc_id"], out="place"), "scores")
    drawn = placed.where("able").count() * percent // 100
    rank = F.when(F.col("able") & (F.col("place") < drawn), F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    return resample(spark.read.parquet(f"{data_dir}/{DOCUMENTS}"), spark.read.parquet(f"{data_dir}/{BENCHMARK}"))
