"""Removal of long byte strings that occur more than once, found with suffix arrays.

1. Every window of ``window`` bytes has an anchor: the place in it where a short string
   has the least hash. Equal windows have their anchors at the same distance. Places whose
   anchor string occurs nowhere else cannot repeat, so their text never leaves its task.
2. The text around each other anchor goes to a task by the anchor's hash, so that equal
   windows meet. Copies that a task of the step before saw itself are settled there.
3. Each task cuts its texts into blocks, counted from the anchor, and sorts the suffixes of
   the block sequence. Neighbours that begin with the same blocks are then compared by
   the bytes to the left and right, which gives exactly the windows that repeat.

The suffixes are sorted by the linear grouping construction. Suffixes with the same
longest Lyndon prefix form a group. Groups are finished from the highest to the lowest;
each extends the prefix of the nearest smaller suffix before its members. One pass over the
sorted suffixes then puts each group's members in order. No step renames and recurses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from roadsense.llm.common import DOCUMENTS, sliced, stored, text_bytes

WINDOW_BYTES = 400
# Bytes hashed at once, and bytes of documents behind each task that sorts suffixes.
CHUNK_BYTES = 1 << 20
BLOCK_BYTES = 8 << 20
# Windows around anchors that more places share are told apart by digests of whole windows,
# so that no task has to hold all texts around one anchor.
COMMON_ANCHOR = 2_000
# Bytes of text that a task remembers to settle its own copies.
REMEMBERED_BYTES = 64 << 20

_PLACE_BITS = 22
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of all suffixes in order; the last symbol must be the least and stand alone."""
    n = len(symbols)
    members: list[list[int]] = []
    by_symbol: dict[int, list[int]] = {}
    for i, s in enumerate(symbols):
        by_symbol.setdefault(s, []).append(i)
    group = [0] * n
    for s in sorted(by_symbol):
        for i in by_symbol[s]:
            group[i] = len(members)
        members.append(by_symbol[s])
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]

    smaller = list(range(-1, n - 1))  # in the end: the nearest earlier suffix that is smaller
    finished = bytearray(n)
    sizes = []  # (group, size) from the highest to the lowest
    at = len(members) - 1
    while at >= 0:
        mine = [i for i in members[at] if group[i] == at]
        if mine:
            sizes.append((at, len(mine)))
            for i in mine:
                finished[i] = 1
            times: dict[int, int] = {}
            for i in mine:
                p = smaller[i]
                while p >= 0 and finished[p]:
                    p = smaller[p]
                smaller[i] = p
                if p >= 0:
                    times[p] = times.get(p, 0) + 1
            longer: dict[tuple[int, int], list[int]] = {}
            for p, count in times.items():
                longer.setdefault((group[p], count), []).append(p)
            # Just above their old group; among them, more repeats stand higher.
            for old, count in sorted(longer, reverse=True):
                new, top = len(members), above[old]
                members.append(longer[old, count])
                below.append(old)
                above.append(top)
                above[old] = new
                if top >= 0:
                    below[top] = new
                for p in members[new]:
                    group[p] = new
        at = below[at]

    free, start = [0] * len(members), 0
    for g, size in reversed(sizes):
        free[g] = start
        start += size
    order = [n - 1] * n
    placed = bytearray(n)
    free[group[n - 1]] += 1
    placed[n - 1] = 1
    for r in range(n):
        i = order[r] - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = smaller[i]
    return order


def anchors(pieces: list[bytes], window: int):
    """Which anchor each window has: ``(piece, first window, windows, anchor, hash)`` arrays.

    Neighbouring windows with the same anchor make one entry.
    """
    gram = max(1, window // 4)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < window:
        return (np.zeros(0, np.int64),) * 5
    steps = np.full(len(data) + 1, _BASE, np.uint64)
    steps[0] = 1
    total = np.r_[np.uint64(0), np.cumsum(_BYTE[data] * np.cumprod(steps)[:-1])]
    steps[1:] = pow(_BASE, -1, 1 << 64)
    hashes = (total[gram:] - total[:-gram]) * np.cumprod(steps)[: len(data) - gram + 1]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)

    places = np.arange(len(hashes), dtype=np.uint64)
    least = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places
    width, covered = window - gram + 1, 1
    while covered * 2 <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < width:
        least = np.minimum(least[: covered - width], least[width - covered :])
    anchor = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)

    ends = np.cumsum([len(p) for p in pieces])
    piece = np.searchsorted(ends, np.arange(len(anchor)), "right")
    whole = np.arange(len(anchor)) + window <= ends[piece]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1]) | (whole[1:] != whole[:-1])]
    first = np.flatnonzero(new)
    length = np.diff(np.r_[first, len(anchor)])
    first, length = first[whole[first]], length[whole[first]]
    piece = piece[first]
    begin = ends[piece] - [len(pieces[p]) for p in piece]
    return piece, first - begin, length, anchor[first] - begin, hashes[anchor[first]].view(np.int64)


def anchor_table(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, first, windows, shift, gram)``: runs of windows with one anchor each."""
    names = ["doc_id", "first", "windows", "shift", "gram"]

    def settled(ids, offsets, pieces):
        piece, first, length, anchor, gram = anchors(pieces, window)
        at = np.array(offsets, np.int64)[piece] + first
        columns = [np.array(ids, np.int64)[piece], at, length.astype(np.int32), (anchor - first).astype(np.int32), gram]
        yield from pa.table(columns, names).to_batches(10_000)

    def run(batches):
        ids, offsets, pieces, size = [], [], [], 0
        for batch in sliced(batches):
            for i, text in zip(*(c.to_pylist() for c in batch.columns)):
                for at in range(0, max(len(text or b"") - window + 1, 0), CHUNK_BYTES):
                    pieces.append(text[at : at + CHUNK_BYTES + window - 1])
                    ids.append(i)
                    offsets.append(at)
                    size += len(pieces[-1])
                    if size >= CHUNK_BYTES:
                        yield from settled(ids, offsets, pieces)
                        ids, offsets, pieces, size = [], [], [], 0
        if pieces:
            yield from settled(ids, offsets, pieces)

    return docs.mapInArrow(run, "doc_id long, first long, windows int, shift int, gram long")


def _sorted_bytes(rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by group, then bytes, and how many bytes each shares with the one before (-1: new group)."""
    padded = np.zeros((len(rows), -(-max(rows.shape[1], 1) // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    order = np.lexsort((*padded.view(">u8").astype(np.uint64).T[::-1], group))
    rows, group = rows[order], group[order]
    differs = np.c_[rows[1:] != rows[:-1], np.ones(len(rows) - 1, bool)]
    shared = np.where(group[1:] == group[:-1], differs.argmax(axis=1), -1)
    return order, np.r_[-1, shared]


def repeated_windows(texts: list[bytes], shifts: list[int], window: int) -> list[np.ndarray]:
    """For each text, which of its windows occur more than once among all texts.

    ``shifts`` says where each text has its anchor; only windows that have it at the same
    distance are compared. All starts are windows of their own.
    """
    block = max(1, window // 10)
    inner = (window - block + 1) // block
    names: dict[bytes, int] = {}
    symbols, owner, place = [], [], []
    for i, (text, shift) in enumerate(zip(texts, shifts)):
        starts = range(shift % block, len(text) - block + 1, block)
        symbols += [names.setdefault(text[x : x + block], len(names) + 2) for x in starts]
        symbols.append(1)
        owner += [i] * (len(starts) + 1)
        place += [*starts, -1]
    symbols.append(0)

    length = np.array([len(t) for t in texts])
    windows = np.maximum(length - window + 1, 0)
    found = np.zeros(windows.sum(), bool)
    order = np.array(suffix_array(symbols))
    code = np.array(symbols + [0] * inner)
    whole = np.ones(len(order), bool)
    for k in range(inner):
        whole &= code[order + k] > 1
    order = order[whole]
    if not len(order):
        return np.split(found, np.cumsum(windows)[:-1])
    alike = np.ones(len(order) - 1, bool)
    for k in range(inner):
        alike &= code[order[1:] + k] == code[order[:-1] + k]
    group = np.cumsum(np.r_[0, ~alike])
    shared = np.bincount(group)[group] > 1
    order, group = order[shared], group[shared]
    if not len(order):
        return np.split(found, np.cumsum(windows)[:-1])

    # The blocks are equal; what a window has to their left and right decides.
    owner, place = np.array(owner)[order], np.array(place)[order]
    begin = np.cumsum(length + 2 * block) - length
    space = bytes(block)
    data = np.frombuffer(space + b"".join(space + t + space for t in texts) + bytes(window), np.uint8)
    centre = begin[owner] + place
    left = data[centre[:, None] - np.arange(1, block + 1)]
    right = data[centre[:, None] + np.arange(inner * block, window)]
    by_left, same_left = _sorted_bytes(left, np.zeros(len(left), np.int64))
    by_right, same_right = _sorted_bytes(right, group)
    classes = np.empty((2, len(order)), np.int64)
    for r in range(block):
        start = place - r
        there = np.flatnonzero((start >= 0) & (start + window <= length[owner]))
        if len(there) < 2:
            continue
        classes[0, by_left] = np.cumsum(same_left < r)
        classes[1, by_right] = np.cumsum(same_right < window - inner * block - r)
        key = classes[0, there] * (len(order) + 1) + classes[1, there]
        sort = np.argsort(key)
        same = key[sort][1:] == key[sort][:-1]
        twice = there[sort[np.r_[same, False] | np.r_[False, same]]]
        found[(np.cumsum(windows) - windows)[owner[twice]] + start[twice]] = True
    return np.split(found, np.cumsum(windows)[:-1])


def _runs(flags: np.ndarray) -> tuple[list[int], list[int]]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()


_RUN = "doc_id long, first long, windows int"
_SHARED = f"block long, digest binary, shift int, text binary, {_RUN}"
_ARROW = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def shared_texts(marked: DataFrame, window: int, blocks: int) -> DataFrame:
    """Cut out the text around each anchor of ``marks`` and settle the copies a task sees itself.

    A row has either ``block``, the task that is to compare the text; or ``digest``, for
    one window at an anchor that very many places share; or neither, if its windows are
    known to repeat.
    """

    def run(batches):
        seen, size = {}, 0  # text -> its first place, or None once a copy was found
        for batch in sliced(batches, 64):
            rows = []
            for i, text, marks in zip(*(c.to_pylist() for c in batch.columns)):
                for m in marks:
                    first, windows = m["first"], m["windows"]
                    part = text[first : first + windows + window - 1]
                    if part in seen:
                        rows += [(None, None, None, None, *place) for place in (seen[part], (i, first, windows)) if place]
                        seen[part] = None
                        continue
                    if size > REMEMBERED_BYTES:
                        seen, size = {}, 0
                    seen[part] = i, first, windows
                    size += len(part)
                    if m["common"]:
                        digests = (xxh3_128_digest(part[k : k + window]) for k in range(windows))
                        rows += [(None, d, None, None, i, first + k, 1) for k, d in enumerate(digests)]
                    else:
                        rows.append((m["gram"] % blocks, None, m["shift"], part, i, first, windows))
                if len(rows) > 10_000:
                    yield _rows(rows, _SHARED)
                    rows = []
            yield _rows(rows, _SHARED)

    return marked.select("doc_id", "text", "marks").mapInArrow(run, _SHARED)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[t]) for c, (_, t) in zip(columns, fields)], [f[0] for f in fields])


def repeated_runs(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``(doc_id, first, windows)``: runs of windows that also start anywhere else.

    ``docs`` has ``doc_id`` and ``text`` as bytes.
    """
    blocks = text_bytes(docs) // BLOCK_BYTES + 1
    table = stored(anchor_table(docs, window), "anchors")
    places = table.groupBy("gram").agg(F.count("doc_id").alias("places")).where("places > 1")
    known = table.join(stored(places, "shared-anchors"), "gram")
    mark = F.struct("first", "windows", "shift", "gram", (F.col("places") > COMMON_ANCHOR).alias("common"))
    marks = known.groupBy("doc_id").agg(F.collect_list(mark).alias("marks"))
    shared = stored(shared_texts(docs.join(marks, "doc_id"), window, blocks), "shared-texts")

    def compare(texts: pa.Table) -> pa.Table:
        found = repeated_windows(texts["text"].to_pylist(), texts["shift"].to_pylist(), window)
        rows = []
        for i, first, flags in zip(texts["doc_id"].to_pylist(), texts["first"].to_pylist(), found):
            rows += [(i, first + start, length) for start, length in zip(*_runs(flags))]
        return pa.Table.from_batches([_rows(rows, _RUN)])

    run = ["doc_id", "first", "windows"]
    compared = shared.where("block is not null").groupBy("block").applyInArrow(compare, _RUN)
    digests = shared.where("digest is not null")
    again = digests.groupBy("digest").agg(F.count("doc_id").alias("n")).where("n > 1").select("digest")
    common = digests.join(stored(again, "shared-windows"), "digest", "left_semi")
    return shared.where("block is null and digest is null").select(*run).union(compared).union(common.select(*run))


def remove_repeated(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Take every byte out that a repeated string of ``window`` bytes covers, all copies included.

    Works on the UTF-8 bytes of ``text`` and returns ``(doc_id, n_bytes, n_removed,
    n_spans, content)``: the bytes that stay, joined, and how many runs were removed.
    What stays may end within a character. Null texts are empty and shorter texts
    stay as they are. Ids must not be null or repeat; other columns play no part.
    """
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    runs = repeated_runs(plain, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))

    def cut(batches):
        for batch in sliced(batches):
            rows = []
            for i, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or b""
                kept, spans, end = [], 0, 0
                for first, last in sorted((r["first"], r["first"] + r["windows"] + window - 1) for r in runs or ()):
                    if first > end or not spans:
                        kept.append(text[end:first])
                        spans += 1
                    end = max(end, last)
                kept.append(text[end:])
                content = b"".join(kept)
                rows.append((i, len(text), len(text) - len(content), spans, content))
            yield _rows(rows, schema)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, content binary"
    return plain.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(cut, schema)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its bytes, how many are in strings that repeat, and a digest of the rest."""
    found = remove_repeated(spark.read.parquet(f"{data_dir}/{DOCUMENTS}"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
