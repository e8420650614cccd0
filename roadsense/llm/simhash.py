"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Two fingerprints that differ in at most three bits differ in at most one bit in
their upper or their lower half. Each 32-bit half is compared around anchors: the
words of a perfect Hamming code over 31 bits, times the free last bit. Every half
lies within one bit of an anchor (the covering radius), so if ``x`` and ``y`` are
one bit apart, ``y`` lies within two bits of the anchor nearest to ``x``. Copying
each half to all anchors within two bits, at most 17, therefore brings every pair
together, while an anchor only sees a 2**-27 share of unrelated fingerprints.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm.common import DOCUMENTS, sliced, stored
from roadsense.llm.components import connected_components

SEED = 42
MAX_DISTANCE = 3
# Groups above this size are searched breadth-first instead of pair by pair.
SMALL_GROUP = 32


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of the text's word shingles; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 1 << 16):
        part = shingles[at : at + (1 << 16)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(shingles), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fp)``: each text's SimHash as a signed 64-bit number.

    Only A to Z are lower-cased and only ASCII white space parts words. Null
    texts count as empty and get fingerprint 0.
    """

    def run(batches):
        for batch in sliced(batches):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            fps = pa.array([simhash(t or b"", shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def anchors_near(half: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Anchors within two bits of 32-bit words: ``(word index, anchor)`` pairs.

    The first pair holds each word's nearest anchor, at most one bit away.
    """
    half = half.astype(np.uint32)
    # The positions of the set bits, numbered from 1, cancel out in a code word.
    syndrome = np.zeros(len(half), np.uint32)
    for j in range(5):
        mask = np.uint32(sum(1 << (i - 1) for i in range(1, 32) if i >> j & 1))
        syndrome |= (np.bitwise_count(half & mask) & np.uint8(1)).astype(np.uint32) << np.uint32(j)
    bit = np.array([0] + [1 << i for i in range(31)], np.uint32)
    every = np.arange(len(half))
    nearest = half ^ bit[syndrome]
    found = [(every, nearest), (every, nearest ^ np.uint32(1 << 31))]
    for i in range(1, 32):
        other = syndrome ^ np.uint32(i)
        at = np.flatnonzero((syndrome > 0) & (other > i))
        found.append((at, half[at] ^ bit[i] ^ bit[other[at]]))
    return found


def spread_to_anchors(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Copy fingerprints to their anchors: arrays of anchor, fingerprint, is-nearest."""
    raw = fps.view(np.uint64)
    anchors, copies, home = [], [], []
    for part, shift in enumerate((0, 32)):
        half = (raw >> np.uint64(shift)).astype(np.uint32)
        for k, (at, anchor) in enumerate(anchors_near(half)):
            anchors.append(anchor.astype(np.int64) | part << 32)
            copies.append(fps[at])
            home.append(np.full(len(at), k == 0))
    return np.concatenate(anchors), np.concatenate(copies), np.concatenate(home)


def _far(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.bitwise_count((x ^ y).view(np.uint64))


def _forest(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is connected within one group, fewer than its members."""
    left, right, rest = [], [], np.unique(fps)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            x = queue.pop()
            near = _far(rest, x) <= distance
            if near.any():
                left.append(np.full(int(near.sum()), x))
                right.append(rest[near])
                queue.extend(rest[near])
                rest = rest[~near]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def links_at_anchors(anchor: np.ndarray, fps: np.ndarray, home: np.ndarray, distance: int):
    """Compare the fingerprints that share an anchor (rows sorted by anchor)."""
    left, right = [], []
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    for s, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        a, b = _forest(fps[s : s + n], distance)
        left.append(a)
        right.append(b)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, SMALL_GROUP):
        i = np.flatnonzero(small[:-step] & (anchor[step:] == anchor[:-step]))
        if not len(i):
            break
        j = i + step
        hit = (home[i] | home[j]) & (fps[i] != fps[j]) & (_far(fps[i], fps[j]) <= distance)
        left.append(fps[i[hit]])
        right.append(fps[j[hit]])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(distinct_fps: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``distance`` bits.

    Takes one bigint column without repeats. Large groups are joined by a spanning
    forest, so the number of links stays below the number of copies at anchors.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}: beyond it two halves may both differ too much")

    def spread(batches):
        for batch in batches:
            out = spread_to_anchors(batch.column(0).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["anchor", "fp", "home"])

    def compare(batches):
        kept = None
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            kept = new if kept is None else [np.concatenate(x) for x in zip(kept, new)]
            whole = int(np.searchsorted(kept[0], kept[0][-1])) if len(kept[0]) else 0  # the last group may go on
            if whole:
                a, b = links_at_anchors(*(x[:whole] for x in kept), distance)
                kept = [x[whole:] for x in kept]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        if kept is not None and len(kept[0]):
            a, b = links_at_anchors(*kept, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    copies = distinct_fps.mapInArrow(spread, "anchor long, fp long, home boolean")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fp, component_id)`` for every document.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``distance`` differing bits, the document itself included. Documents with equal
    fingerprints are linked, those without a word (fingerprint 0) too. Equal
    fingerprints are compared once, whatever number of documents has them.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(groups.select("fp"), distance))
    groups = groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(firsts, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/{DOCUMENTS}"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
