"""Byte-pair encoding as a streaming transducer with bounded lookahead.

What follows in a word can change the tokens before it only through a chain of
merges: a later merge takes a symbol that an earlier one left free, and so on to
the left, each with a higher rank than the one before. The longest such chain in
the merge list is its sufficient lookahead. Tokens that end further than this
from the end of what has been read are final and are emitted at once, so a word of
any length is encoded with a buffer of fixed size.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm.common import DOCUMENTS, sliced

WORD_TOKENIZER = "word_bpe_49k.json"
# Encoded pieces that a task remembers before it starts anew.
REMEMBERED = 300_000
ID_MASK = (1 << 32) - 1
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACES = re.compile(r"[^\S\x1c-\x1f]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Encoder:
    """Encode texts by a tokenizer file's normaliser, split pattern and merge list."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        steps = [p["type"] for p in (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        if model["type"] != "BPE" or steps != ["Split", "ByteLevel"] or model.get("dropout"):
            raise ValueError("only byte-level BPE with one split pattern is supported")
        vocab = model["vocab"]
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.normal = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters, suffix = byte_letters(), model.get("end_of_word_suffix") or ""
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + suffix] for c in letters]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left], vocab[right]] = rank << 32 | vocab[left + right]  # compares by rank
        self.length = dict.fromkeys([*self.inner, *self.final], 1)
        self.lookahead = self.sufficient_lookahead()
        self.buffer_size = 2 * self.lookahead + 2 * max(self.length.values())
        self.pieces: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def sufficient_lookahead(self) -> int:
        """Symbols that must be known behind a token before it is final.

        ``reach[a]`` is the length of the longest chain that a merge starting with
        ``a`` can end. A merge ``(p, q)`` extends the chains of lower ranks that end
        in a token with which ``q`` starts.
        """
        reach, starts = defaultdict(int), {}
        for (p, q), merged in self.merges.items():
            merged &= ID_MASK
            self.length[merged] = self.length[p] + self.length[q]
            starts[merged] = p
            longest, a = reach[q], q
            while a in starts:
                a = starts[a]
                longest = max(longest, reach[a])
            reach[p] = max(reach[p], longest + self.length[p])
        return max(reach.values(), default=0)

    def merged(self, symbols: list[int]) -> list[int]:
        """Merge the pair of lowest rank, the first from the left, until none is left."""
        get, none = self.merges.get, 1 << 62
        pairs = [get(p, none) for p in zip(symbols, symbols[1:])]
        while pairs and (best := min(pairs)) != none:
            i = pairs.index(best)
            symbols[i : i + 2] = [best & ID_MASK]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = get((symbols[i], symbols[i + 1]), none)
            if i:
                pairs[i - 1] = get((symbols[i - 1], symbols[i]), none)
        return symbols

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Emit a word's tokens as soon as they are final, from a buffer of fixed size."""
        symbols = iter(symbols)
        size = self.buffer_size
        buffer = list(islice(symbols, size))
        while len(buffer) == size:
            done = 0
            for token in self.merged(buffer.copy()):
                if done + self.length[token] > size - self.lookahead:
                    break
                done += self.length[token]
                yield token
            buffer = buffer[done:] + list(islice(symbols, done))
        yield from self.merged(buffer)

    def word(self, word: str) -> bytes:
        """Token ids of one piece of the split pattern, as 32-bit numbers."""
        data = word.encode()
        if len(data) < self.buffer_size:
            return array("i", self.merged([*map(self.inner.__getitem__, data[:-1]), self.final[data[-1]]])).tobytes()
        symbols = chain(map(self.inner.__getitem__, data[:-1]), [self.final[data[-1]]])
        return array("i", self.stream(symbols)).tobytes()

    def run(self, run: str) -> bytes:
        """Token ids of a run of text without white space."""
        if "NFC" in self.normal and not run.isascii():
            run = unicodedata.normalize("NFC", run)
        if "Lowercase" in self.normal:
            run = run.replace("Σ", "σ").lower()  # letter by letter: no special sigma at a word's end
        out = []
        for word in self.pattern.findall(run):
            ids = self.pieces.get(word)
            if ids is None:
                ids = self.word(word)
                if len(word) < 64:
                    self.pieces[word] = ids
            out.append(ids)
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the strings of special tokens give their ids."""
        out, runs = [], self.runs
        parts = self.parts.split(text) if self.parts and "<" in text else [text]
        for part in parts:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            # Python also splits at the four separators U+001C to U+001F, which are not white space here.
            for run in SPACES.sub(" ", part).split(" ") if SEPARATORS.search(part) else part.split():
                ids = runs.get(run)
                if ids is None:
                    ids = self.run(run)
                    if len(run) < 64:
                        runs[run] = ids
                out.append(ids)
            if len(runs) > REMEMBERED:
                runs.clear()
        return np.frombuffer(b"".join(out), np.int32)


class Decoder:
    """Turn token ids back into text piece by piece.

    With a byte-level decoder the only state between pieces is the bytes of an
    unfinished character. A file without a decoder gives its tokens' own strings,
    parted by one space.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        kind = (spec.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder {kind}")
        self.by_bytes = kind == "ByteLevel"
        if self.by_bytes:
            value = {c: b for b, c in enumerate(byte_letters())}
            self.tokens = {
                i: bytes(value[c] for c in t) if all(c in value for c in t) else t.encode() for i, t in self.tokens.items()
            }

    def decode(self, pieces: Iterable[list[int]]) -> Iterator[str]:
        """Text of consecutive pieces of one document's ids."""
        state, begun = codecs.getincrementaldecoder("utf-8")("replace"), False
        for ids in pieces:
            found = map(self.tokens.__getitem__, ids)
            if self.by_bytes:
                yield state.decode(b"".join(found))
            elif len(ids):
                yield (" " if begun else "") + " ".join(found)
                begun = True
        yield state.decode(b"", final=True)


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, ids)``: every whole text's token ids. Null texts have none.

    ``definition`` is the tokenizer file's content, which travels with the tasks.
    """

    def run(batches):
        encoder = Encoder(definition)
        for batch in sliced(batches):
            ids = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Add the decoded ``text`` to rows of ``(doc_id, ids)``."""

    def run(batches):
        decoder = Decoder(definition)
        for batch in sliced(batches):
            texts = []
            for ids in batch.column(1):
                ids = ids.values.to_numpy()
                pieces = (ids[i : i + 65536].tolist() for i in range(0, len(ids), 65536))
                texts.append("".join(decoder.decode(pieces)))
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text.

    ``tokenizer`` is a tokenizer file, by default the word vocabulary in ``TOKENIZER_DIR``.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.read.parquet(f"{data_dir}/{DOCUMENTS}")
    return decode_ids(encode_texts(docs, definition), definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
