"""Removal of repeated passages by relative Lempel-Ziv parsing.

The reference of a document is the text of all documents with a smaller id. Each task holds
one block of it, and documents are parsed against every block that can match them:

1. Every window of ``window`` words has an anchor: the run of about half as many words in it
   that has the least hash. Equal windows have equal anchors. Hashes of anchors tell
   which of them occur in more than one document; all other text stays where it is.
2. The words around each shared anchor go to the reference block of that anchor. Copies
   within one group of documents are settled before they are sent.
3. In each block, documents are parsed in the order of their ids. A factor starts at the
   first window that the reference has, and is extended as long as the reference goes on.
   Words are compared, not hashes. What is parsed becomes reference for the next document.

The words around an anchor hold every window with that anchor, so no match is lost where a
factor ends at the edge of what was sent. Factors that touch are joined before they are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from roadsense.llm.common import DOCUMENTS, sliced, stored, text_bytes

WINDOW_WORDS = 13
# Bytes of text behind each group of documents. A task takes about ten times as much memory.
BLOCK_BYTES = 8 << 20
# Reference blocks for each group of documents.
REFERENCES_PER_GROUP = 4
# Around anchors with more places than this, or than one for so many bytes of the corpus, each window
# is sent by its own words, so that one task never holds all that surrounds a common phrase.
COMMON_ANCHOR = 50_000
COMMON_SHARE = 20_000_000
# Bytes of text hashed at once.
CHUNK_BYTES = 1 << 19

_HASH_BYTES = 5  # of each anchor's hash, beside what its block tells
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each range, whatever its place."""
    total = np.r_[np.uint64(0), np.cumsum(values * _powers(_BASE, len(values)))]
    x = (total[ends] - total[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(values) + 1)[starts]
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text number of every word, and the number of each text's first word."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    space = _SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_at = np.cumsum([1] + [len(t) + 1 for t in texts])
    return _range_hashes(_BYTE[data], starts, ends), np.searchsorted(text_at, starts, "right") - 1, np.searchsorted(starts, text_at)


def anchors(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and place, in words, of every anchor."""
    words, text, first_word = _word_hashes(texts)
    size = _anchor_words(window)
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(len(words) - size + 1)
    hashes = _range_hashes(words, starts, starts + size)
    starts = starts[: len(words) - window + 1]
    place, least = starts.copy(), hashes[starts]
    for k in range(1, window - size + 1):
        later = hashes[k : k + len(starts)]
        lower = later < least
        place[lower] = starts[lower] + k
        least = np.minimum(least, later)
    place = np.unique(place[text[starts] == text[starts + window - 1]])
    return hashes[place], text[place], place - first_word[text[place]]


def _anchor_words(window: int) -> int:
    return window // 2 + 1


def _chunks(ids: list[int], texts: list[bytes]):
    """Cut documents into lists of about ``CHUNK_BYTES`` of text."""
    begin, size = 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= CHUNK_BYTES or i == len(texts):
            yield ids[begin:i], texts[begin:i]
            begin, size = i, 0


def _shared(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray):
    """For each entry: do several ids have its hash, is it the first with it, and all places of the hash."""
    order = np.argsort(hashes, kind="stable")
    by, ids = hashes[order], ids[order]
    starts = np.flatnonzero(np.r_[True, by[1:] != by[:-1]])
    sizes = np.diff(np.r_[starts, len(by)])
    several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
    shared, first, total = np.empty(len(by), bool), np.zeros(len(by), bool), np.empty(len(by), np.int64)
    shared[order] = np.repeat(several, sizes)
    first[order[starts]] = True
    total[order] = np.repeat(np.add.reduceat(places[order], starts), sizes)
    return shared, first, total


def _planes(values: np.ndarray) -> bytes:
    """Bytes of 32-bit numbers with the high ones, mostly zero, together."""
    return values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _packed(group: np.ndarray, ids: np.ndarray, at: np.ndarray, hashes: np.ndarray | None = None, places: np.ndarray | None = None):
    """Pack entries into one row for each group: runs of ids, steps between words, hashes and their places."""
    order = np.argsort(group, kind="stable")
    group, ids, at = group[order], ids[order], at[order].astype(np.uint32)
    cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else group
    for s, e in zip(cuts, [*cuts[1:], len(group)]):
        runs = np.flatnonzero(np.r_[True, ids[s + 1 : e] != ids[s : e - 1]])
        yield (
            int(group[s]),
            ids[s:e][runs].tobytes(),
            np.diff(np.r_[runs, e - s]).astype(np.uint32).tobytes(),
            _planes(np.diff(at[s:e], prepend=np.uint32(0))),
            None if hashes is None else _low_bytes(hashes[order[s:e]]),
            None if places is None else _planes(places[order[s:e]]),
        )


def _low_bytes(hashes: np.ndarray) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()


def _from_low_bytes(data: bytes) -> np.ndarray:
    hashes = np.zeros((len(data) // _HASH_BYTES, 8), np.uint8)
    hashes[:, :_HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _HASH_BYTES)
    return hashes.view(np.uint64).ravel()


def _unpacked(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.repeat(np.frombuffer(r["ids"], np.int64), np.frombuffer(r["counts"], np.uint32)) for r in rows]
    at = [np.cumsum(_from_planes(r["steps"]), dtype=np.uint32) for r in rows]
    return np.concatenate(ids), np.concatenate(at).astype(np.int64)


_FIELDS = ["ids", "counts", "steps", "hashes", "places"]
_PACKED = ", ".join(f"{name} binary" for name in _FIELDS)


def _batch(kind: str, rows: list) -> pa.Table:
    schema = pa.schema([(kind, pa.int64()), *((name, pa.binary()) for name in _FIELDS)])
    return pa.Table.from_pylist([dict(zip((kind, *_FIELDS), r)) for r in rows], schema)


def shared_anchors(docs: DataFrame, window: int, groups: int, common: int) -> DataFrame:
    """Anchors of ``(doc_id, text)`` that more than one document has, by group of documents.

    A task first settles the anchors that its own documents share and sends on one entry for
    each, with the number of its places. Rows without ``doc_group`` list the hashes of
    anchors with more than ``common`` places. Equal hashes of different words only cost a comparison.
    """

    def index(batches):
        def settled(ids, texts):
            found = [(np.array(i, np.int64), *anchors(t, window)) for i, t in _chunks(ids, texts)]
            ids = np.concatenate([i[text] for i, _, text, _ in found])
            hashes, at = np.concatenate([f[1] for f in found]), np.concatenate([f[3] for f in found])
            if not len(ids):
                return
            shared, first, places = _shared(hashes, ids, np.ones(len(ids), np.int64))
            rows = list(_packed(ids[shared] % groups, ids[shared], at[shared]))
            sent = first | ~shared
            places[~shared] = 1
            block = (hashes[sent] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
            rows += _packed(block.astype(np.int64), ids[sent], at[sent], hashes[sent], places[sent])
            for k in range(0, len(rows), 512):
                yield from _batch("block", rows[k : k + 512]).to_batches()

        ids, texts, size = [], [], 0
        for batch in sliced(batches):
            ids += batch.column(0).to_pylist()
            new = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            texts += new
            size += sum(map(len, new))
            if size >= BLOCK_BYTES:
                yield from settled(ids, texts)
                ids, texts, size = [], [], 0
        if texts:
            yield from settled(ids, texts)

    def look_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [r for r in rows if r["hashes"] is None]
        ids, at = _unpacked(out) if out else (np.zeros(0, np.int64),) * 2
        rows = [r for r in rows if r["hashes"] is not None]
        often = []
        if rows:
            own, place = _unpacked(rows)
            hashes = _from_low_bytes(b"".join(r["hashes"] for r in rows))
            shared, first, total = _shared(hashes, own, np.concatenate([_from_planes(r["places"]) for r in rows]).astype(np.int64))
            ids, at = np.r_[ids, own[shared]], np.r_[at, place[shared]]
            often = [(None, None, None, None, _low_bytes(hashes[first & (total > common)]), None)]
        order = np.lexsort((at, ids))
        return _batch("doc_group", [*_packed(ids[order] % groups, ids[order], at[order]), *(r for r in often if r[4])])

    indexed = docs.mapInArrow(index, f"block long, {_PACKED}")
    return indexed.groupBy("block").applyInArrow(look_up, f"doc_group long, {_PACKED}")


_PIECE = "block long, doc_id long, start long, end long, words binary"
_SPAN = "doc_group long, doc_id long, start long, end long"


def _table(rows: list, schema: str) -> pa.Table:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    types = {"long": pa.int64(), "binary": pa.binary()}
    return pa.table([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])


def _pieces(docs: pa.Table, marks: pa.Table, window: int, blocks: int, common: np.ndarray) -> pa.Table:
    """Words around the shared anchors of a group of documents, each with its reference block.

    What an earlier document of the group has too is settled here: it becomes a span without ``words``.
    """
    if not marks.num_rows:
        return _table([], _PIECE)
    size = _anchor_words(window)
    ids, at = _unpacked(marks.to_pylist())
    order = np.lexsort((at, ids))
    ids, at = ids[order], at[order]
    new = np.r_[True, (ids[1:] != ids[:-1]) | (at[1:] != at[:-1])]
    ids, at = ids[new], at[new]
    runs = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    places = dict(zip(ids[runs].tolist(), np.split(at, runs[1:])))
    texts = zip(docs["doc_id"].to_pylist(), docs["text"].cast(pa.binary()).to_pylist())
    marked = sorted((i, t or b"") for i, t in texts if i in places)
    rows: list[tuple] = []
    seen: dict[bytes, int] = {}

    def add(block: int, i: int, start: int, end: int, words: bytes) -> None:
        if seen.setdefault(words, i) == i:
            rows.append((block, i, start, end, words))
        elif rows and rows[-1][4] is None and rows[-1][1] == i and start <= rows[-1][3]:
            rows[-1] = (*rows[-1][:3], max(end, rows[-1][3]), None)
        else:
            rows.append((block, i, start, end, None))

    for own, texts in _chunks([i for i, _ in marked], [t for _, t in marked]):
        hashes, _, first_word = _word_hashes(texts)
        at = np.concatenate([places[i] + first for i, first in zip(own, first_word)])
        hashes = _range_hashes(hashes, at, at + size)
        often = np.isin(hashes & np.uint64((1 << 8 * _HASH_BYTES) - 1), common).tolist()
        block = (hashes % np.uint64(blocks)).astype(np.int64).tolist()
        k = 0
        for i, text in zip(own, texts):
            words = text.split()
            for a in places[i].tolist():
                start, end = max(a + size - window, 0), min(a + window, len(words))
                if often[k]:
                    for s in range(start, end - window + 1):
                        part = b" ".join(words[s : s + window])
                        add(xxh3_64_intdigest(part) % blocks, i, s, s + window, part)
                else:
                    add(block[k], i, start, end, b" ".join(words[start:end]))
                k += 1
    return _table(rows, _PIECE)


def factors(words: bytes, doc_id: int, reference: dict[bytes, int], window: int) -> list[tuple[int, int]]:
    """Parse a document's words into the longest spans ``(start, end)`` that earlier documents have.

    ``reference`` has the least document for each window of words; the document's own are added.
    """
    edges = [0]
    while (space := words.find(b" ", edges[-1])) >= 0:
        edges.append(space + 1)
    edges.append(len(words) + 1)
    found, start, last = [], 0, len(edges) - 1 - window
    while start <= last:
        end = start
        while end <= last and reference.setdefault(words[edges[end] : edges[end + window] - 1], doc_id) < doc_id:
            end += 1
        if end > start:
            found.append((start, end - 1 + window))
        start = end + 1
    return found


def repeated_spans(docs: DataFrame, whole: DataFrame, window: int, groups: int, size: int) -> DataFrame:
    """``(doc_group, doc_id, start, end)``: words that a window of an earlier document covers.

    ``whole`` has the documents of ``docs`` with their ``doc_group``.
    """
    anchored = stored(shared_anchors(docs, window, groups, max(COMMON_ANCHOR, size // COMMON_SHARE)), "anchors")
    # At most one hash for each COMMON_ANCHOR places, and never more than COMMON_SHARE.
    often = anchored.where("doc_group is null").select("hashes").collect()
    common = np.unique(_from_low_bytes(b"".join(bytes(r.hashes) for r in often)))
    blocks = groups * REFERENCES_PER_GROUP

    def pieces(texts: pa.Table, marks: pa.Table) -> pa.Table:
        return _pieces(texts, marks, window, blocks, common)

    def parse(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        reference, rows = {}, []
        for _, i, start, end, words in zip(*(c.to_pylist() for c in table.columns)):
            spans = [(0, end - start)] if words is None else factors(words, i, reference, window)
            rows += [(i % groups, i, start + s, start + e) for s, e in spans]
        return _table(rows, _SPAN)

    marks = anchored.where("doc_group is not null").groupBy("doc_group")
    sent = whole.groupBy("doc_group").cogroup(marks).applyInArrow(pieces, _PIECE)
    return sent.groupBy("block").applyInArrow(parse, _SPAN)


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that touch or overlap."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def remove_repeated(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    keep_spacing: bool = False,
) -> DataFrame:
    """Take repeated passages out of every document but the one with the smallest id.

    Returns ``(doc_id, n_words, n_removed, text, rest)``: ``text`` has the words that
    stay, joined by one space (``keep_spacing``: texts that lose nothing stay as they
    are), and ``rest`` is a struct of the input's other columns
    (null if there are none). Words are parted by ASCII white space. Null texts have
    no words. Rows without an id keep all their words and take none from others. Repeated
    rows are treated alike, but texts that differ must not have the same id.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    plain = plain.where("doc_id is not null")
    size = text_bytes(plain)
    parts = size // BLOCK_BYTES + 1
    rest = F.struct(*others) if others else F.lit(None).cast("boolean")
    whole = docs.select(
        F.pmod(F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)), F.lit(parts)).alias("doc_group"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        rest.alias("rest"),
    )

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        spans: dict[int, list[tuple[int, int]]] = {}
        for i, start, end in zip(*(found[c].to_pylist() for c in ("doc_id", "start", "end"))):
            spans.setdefault(i, []).append((start, end))
        n_words, n_removed, kept = [], [], []
        for i, text in zip(table["doc_id"].to_pylist(), table["text"].cast(pa.binary()).to_pylist()):
            words = (text or b"").split()
            n_words.append(len(words))
            for start, end in reversed(_joined(spans.get(i, []))):
                del words[start:end]
            n_removed.append(n_words[-1] - len(words))
            kept.append(text if keep_spacing and not n_removed[-1] else b" ".join(words))
        columns = [table["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        columns += [pa.array(kept, pa.binary()).cast(pa.string()), table["rest"]]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "text", "rest"])

    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("doc_id", "n_words", "n_removed")])
    schema = schema.add("text", T.StringType()).add("rest", whole.schema["rest"].dataType)
    # The documents are dealt to their groups once: both steps that read them so share one shuffle.
    spans = repeated_spans(plain, whole, window_words, parts, size)
    return whole.groupBy("doc_group").cogroup(spans.groupBy("doc_group")).applyInArrow(cut, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, how many repeat earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/{DOCUMENTS}").select("doc_id", "text")
    return remove_repeated(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
