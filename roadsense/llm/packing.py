"""Best-fit packing of documents into sequences with a grouping genetic algorithm.

Only lengths matter for packing, and there are no more lengths than a sequence has
tokens. A candidate is therefore a list of bins described by the lengths they hold
and how often each bin occurs, whatever the number of documents. Islands of
candidates evolve in tasks of their own: crossover puts whole well-filled bins of
one parent into the other, removes bins that now hold documents twice, and packs
the displaced documents by best fit. Each island's best candidate moves on to the
next island between epochs. The documents are then dealt into the winner's bins by
their number among the documents of equal length, without gathering them anywhere.
"""

from __future__ import annotations

import json
import math
import os
import random
import re
import zlib
from array import array
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsense.llm.bpe import byte_letters
from roadsense.llm.common import DOCUMENTS, sliced, stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 1024
END_ID = 2
ISLANDS = 6
POPULATION = 6
GENERATIONS = 10
EPOCHS = 3
REMEMBERED = 300_000

# The split pattern fails on very long runs of white space, so these are cut out first.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}+")

Bins = dict[tuple[int, ...], int]


class ChunkIds(dict):
    """Ids of text between single spaces, as 32-bit numbers; remembers what it has seen.

    A space between two visible characters always begins a new piece of the split
    pattern, so the text between such spaces can be encoded on its own.
    """

    def __init__(self, definition: str):
        import tiktoken

        spec = json.loads(definition)
        value = {c: b for b, c in enumerate(byte_letters())}
        ranks = {bytes(value[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        if [spec["model"]["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))) or spec["normalizer"]:
            raise ValueError("only byte-level BPE whose ids follow its merge list is supported")
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.codec = tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special)
        self.whole = re.compile("|".join(map(re.escape, self.special)) or "(?!)")

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise ValueError("white space beside a space")
        ids = array("I", self.codec.encode_ordinary(" " + chunk)).tobytes()
        if len(self) > REMEMBERED:
            self.clear()
        if len(chunk) < 64:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(text) >= 10_000 and LONG_BLANK.search(text):
            return self.encode_with_long_blanks(text)
        first, *rest = text.split(" ")
        if not (first and first[-1].isspace()) and not ("<" in text and self.whole.search(text)):
            try:
                rest = b"".join(map(self.__getitem__, rest))
                if first or not rest:
                    return array("I", self.codec.encode_ordinary(first)).tobytes() + rest
                return rest
            except ValueError:
                pass
        return array("I", self.codec.encode(text, allowed_special="all")).tobytes()

    def encode_with_long_blanks(self, text: str) -> bytes:
        """Encode long runs of white space as one piece each, as the split pattern has them.

        The last character of a run belongs to the word behind it, if there is one.
        """
        found, at = [], 0
        for run in LONG_BLANK.finditer(text):
            word_follows = run.end() < len(text) and not self.whole.match(text, run.end())
            end = run.end() - word_follows
            found += [self.encode(text[at : run.start()]), array("I", self.codec._encode_single_piece(text[run.start() : end])).tobytes()]
            at = end
        return b"".join([*found, self.encode(text[at:])])


def token_pieces(docs: DataFrame, definition: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents and cut those longer than ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids_crc32, task, nth)``; ``nth`` numbers
    the pieces of equal length within a task. All pieces but the first are full.
    """

    def run(batches):
        codec, seen, task = ChunkIds(definition), Counter(), TaskContext.get().partitionId()
        end = np.uint32(END_ID).tobytes()
        for batch in sliced(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = codec.encode(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (s, e) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, s, e - s, zlib.crc32(ids[4 * s : 4 * e]), task, seen[e - s]))
                    seen[e - s] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


def best_fit(counts: dict[int, int], capacity: int, rng: random.Random | None = None) -> Bins:
    """Pack lengths, longest first, each time adding the length that leaves least room.

    With ``rng`` some choices take a shorter length, which gives other packings.
    """
    left = {n: c for n, c in counts.items() if c}
    lengths, bins = sorted(left), Counter()
    while lengths:
        room, held = capacity - lengths[-1], Counter({lengths[-1]: 1})
        while (at := bisect_right(lengths, room)) and room:
            if rng and at > 1 and rng.random() < 0.1:
                at -= rng.randrange(min(at, 8))
            while at and held[lengths[at - 1]] >= left[lengths[at - 1]]:
                at -= 1
            if not at:
                break
            held[lengths[at - 1]] += 1
            room -= lengths[at - 1]
        times = min(left[n] // k for n, k in held.items())
        bins[tuple(sorted(held.elements(), reverse=True))] += times
        for n, k in held.items():
            left[n] -= k * times
            if not left[n]:
                lengths.remove(n)
    return dict(bins)


def crossover(giver: Bins, taker: Bins, counts: dict[int, int], capacity: int, rng: random.Random) -> Bins:
    """Put well-filled bins of one parent into the other and mend what they displace."""
    child, left = Counter(), Counter(counts)

    def take(bins: Bins, chance: float) -> None:
        for held, times in sorted(bins.items()):
            if sum(held) >= 0.995 * capacity and rng.random() < chance:
                need = Counter(held)
                fit = min(times, *(left[n] // k for n, k in need.items()))
                if fit > 0:
                    child[held] += fit
                    left.subtract({n: k * fit for n, k in need.items()})

    take(giver, 0.5)
    take(taker, 0.95)
    for held, times in best_fit(left, capacity, rng).items():
        child[held] += times
    return dict(child)


def fitness(bins: Bins, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, fuller ones."""
    return sum(bins.values()), -sum(t * (sum(held) / capacity) ** 2 for held, t in bins.items())


def evolve(population: list[Bins], counts: dict[int, int], capacity: int, seed: int) -> list[Bins]:
    """Evolve one island for some generations; the best candidate comes first."""
    rng = random.Random(seed)
    population = population + [best_fit(counts, capacity, rng) for _ in range(POPULATION - len(population))]
    for _ in range(GENERATIONS):
        population.sort(key=lambda b: fitness(b, capacity))
        giver, taker = rng.sample(population[: POPULATION // 2 + 1], 2)
        population[-1] = crossover(giver, taker, counts, capacity, rng)
    return sorted(population, key=lambda b: fitness(b, capacity))


def pack_lengths(spark: SparkSession, counts: dict[int, int], capacity: int) -> Bins:
    """Find bins for the given number of pieces of each length."""
    least = math.ceil(sum(n * c for n, c in counts.items()) / capacity)
    best = best_fit(counts, capacity)
    elites = [best] * ISLANDS

    def island(tables):
        for table in tables:
            for number, epoch, bins in zip(*(c.to_pylist() for c in table.columns)):
                start = [dict((tuple(held), times) for held, times in json.loads(bins))]
                found = evolve(start, counts, capacity, number * 1000 + epoch)[0]
                yield pa.RecordBatch.from_pylist([{"island": number, "bins": json.dumps(list(found.items()))}])

    for epoch in range(EPOCHS):
        if sum(best.values()) <= least:
            break
        rows = [(i, epoch, json.dumps(list(elites[i - 1].items()))) for i in range(ISLANDS)]  # from the next island
        start = spark.createDataFrame(rows, "island int, epoch int, bins string").repartition(ISLANDS, "island")
        found = {r["island"]: json.loads(r["bins"]) for r in start.mapInArrow(island, "island long, bins string").collect()}
        elites = [{tuple(held): times for held, times in found[i]} for i in range(ISLANDS)]
        best = min([best, *elites], key=lambda b: fitness(b, capacity))
    return best


def places(bins: Bins) -> list[np.ndarray]:
    """Where the pieces of each length go, as sorted runs.

    Columns: length, first piece's number among its length, pieces in each bin,
    first sequence, place in the sequence.
    """
    rows, used, sequence = [], Counter(), 0
    for held, times in sorted(bins.items()):
        at = 0
        for n, k in sorted(Counter(held).items()):
            rows.append((n, used[n], k, sequence, at))
            used[n] += k * times
            at += n * k
        sequence += times
    return [np.array(c, np.int64) for c in zip(*sorted(rows))]


def pack(
    docs: DataFrame, definition: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for
    every piece. Each document ends with one end token, so null and empty texts have
    length 1. Only documents longer than a sequence are cut.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, definition, capacity, id_col, text_col), "pieces")
    by_task = stored(pieces.groupBy("task", "length").count(), "lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = places(pack_lengths(spark, counts, capacity)) if counts else [np.zeros(1, np.int64)] * 5

    def deal(batches):
        length, first, each, sequence, offset = runs
        keys = length << 44 | first
        for batch in batches:
            own, nth = (batch.column(i).to_numpy() for i in (3, 5))
            at = np.searchsorted(keys, own << 44 | nth, "right") - 1
            order = nth - first[at]
            columns = [*batch.columns[:5], pa.array(sequence[at] + order // each[at]), pa.array(offset[at] + order % each[at] * own)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(by_task, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("nth")
    )
    return numbered.mapInArrow(
        deal, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def tokenizer_definition(name: str = BYTE_TOKENIZER) -> str:
    """Content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence and place of every document's tokens."""
    return pack(spark.read.parquet(f"{data_dir}/{DOCUMENTS}"), tokenizer_definition())
