import gzip
import hashlib
import json
import os
import random
import zlib
from base64 import b32encode

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadsense.llm import bpe, language, license_texts, licenses, packing, spotsigs, url_filter, warc

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_TOKENIZER)
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], packing.BYTE_TOKENIZER)
# Made-up pieces that touch the tokenizers' special cases.
PIECES = [*"aeinorst'", *"éßΣİ日本 \n\t.,!?0129½Ⅷ\x1c\x85　", "  ", "́", "'ll", "<|endoftext|>", "<|", "👍🏽"]


def odd_texts(n, seed):
    rng = random.Random(seed)
    return [None, "", " ", *("".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(n))]


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(WORD_FILE), bpe.Encoder(open(WORD_FILE, encoding="utf-8").read())


def test_ids_and_decoded_text_equal_the_library(documents, word_tokenizer):
    texts = odd_texts(300, 1)
    definition = open(WORD_FILE, encoding="utf-8").read()
    rows = bpe.decode_ids(bpe.encode_texts(documents(list(enumerate(texts))), definition), definition).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = word_tokenizer[0].encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == expected
        assert r.text == word_tokenizer[0].decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("letters", ["a", "ab", "theraionsgd"])
def test_long_words_stream_to_the_same_tokens(word_tokenizer, letters):
    library, own = word_tokenizer
    text = "".join(random.Random(4).choices(letters, k=4 * own.buffer_size + 7))
    assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_byte_level_decoding_carries_unfinished_characters():
    library, decoder = Tokenizer.from_file(BYTE_FILE), bpe.Decoder(open(BYTE_FILE, encoding="utf-8").read())
    ids = library.encode("né 日本 👍🏽 ok", add_special_tokens=False).ids
    assert "".join(decoder.decode([i] for i in ids)) == "né 日本 👍🏽 ok"


def test_packing_places_every_token_once(documents):
    texts = odd_texts(150, 2) + ["word " * n for n in (1022, 1023, 1024, 2500)]
    library = Tokenizer.from_file(BYTE_FILE)
    rows = packing.pack(documents(list(enumerate(texts))), packing.tokenizer_definition(), capacity=64).collect()
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(texts)}
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == by_doc.get(r.doc_id, 0)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.length == 64 or r.piece == 0
        by_doc[r.doc_id] = r.start + r.length
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc == {i: len(x) for i, x in ids.items()}
    for held in by_sequence.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(by_doc.values()) // 64) * 1.05 + 1


def test_evolution_improves_on_best_fit():
    counts = dict.fromkeys((6, 10, 16, 17, 34, 51), 12)  # best fit alone leaves room where exact triples exist
    start = packing.best_fit(counts, 101)
    best = packing.evolve([start], counts, 101, seed=1)[0]
    held = {}
    for bins, times in best.items():
        assert sum(bins) <= 101
        for n in bins:
            held[n] = held.get(n, 0) + times
    assert held == counts
    assert packing.fitness(best, 101) <= packing.fitness(start, 101)


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/\r\nX: 1", b"same"), (2, None, b"same"), (3, "u", b""), (4, "u", b""), (5, "u", b"WARC/1.1\r\n\r\n\xff")]
    records = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    warc.write_archives(warc.resolve_revisits(records), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
    }
    for page_id, _, payload in rows:
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
    assert bytes(got[5].payload) == rows[4][2]
    files = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "w").glob("part-*"))
    assert files.count(b"WARC-Type: revisit") == 2 and b"\nX: 1" not in files


def test_small_payloads_are_never_revisits(spark):
    records = spark.createDataFrame([(1, "u", b"ab"), (2, "u", b"ab")], "page_id long, url string, payload binary")
    assert [r.refers_to for r in warc.resolve_revisits(records, min_bytes=3).collect()] == [None, None]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(6)
    stems = {"x1": ["ka", "lo", "mi"], "x2": ["ka", "tsch", "mü"], "x3": ["eau", "lo", "què"]}  # made-up languages
    rows = [
        (i, " ".join("".join(rng.choices(stems[lang], k=3)) for _ in range(rng.randint(3, 40))), lang)
        for i in range(600)
        for lang in [rng.choice(list(stems))]
    ] + [(900, None, "x1"), (901, "12 !", "x1"), (902, "", None), (903, "kalo " * 30_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    test = language.held_out()
    got = {r.doc_id: r for r in language.predict(docs, language.train(docs.where(~test))).collect()}
    assert len(got) == len(rows)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    held = [r.doc_id for r in docs.where(test & (F.col("doc_id") < 600)).collect()]
    assert np.mean([got[i].lang_pred == rows[i][2] for i in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labels_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.predict(docs, language.train(docs)).first().lang_pred == "und"


def test_license_notices_are_found_in_any_place(documents):
    filler = " ".join(f"word{i}" for i in range(50))
    rows = [(i, f"{filler[: i * 7]} {text} {filler[: i * 3]}") for i, (_, text) in enumerate(licenses.NOTICES)]
    rows += [(100, None), (101, ""), (102, "MIT License"), (103, filler), (104, rows[0][1] + " " + rows[2][1])]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(rows)).collect()}
    assert {i: got[i] for i in range(len(licenses.NOTICES))} == {i: [name] for i, (name, _) in enumerate(licenses.NOTICES)}
    assert [got[i] for i in (100, 101, 102, 103)] == [[]] * 4
    assert got[104] == ["Apache-2.0", "MIT"]


def test_related_licenses_are_told_apart(documents):
    gnu = (
        "# {0} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {1} as\n# published by the "
        "Free Software Foundation, either version {2} of the\n# License, or (at your option) any later version.\n"
    )
    bsd2 = license_texts.BSD_CONDITIONS + license_texts.BSD_WARRANTY
    bsd3 = license_texts.BSD_CONDITIONS + license_texts.BSD_NO_ENDORSEMENT + license_texts.BSD_WARRANTY
    texts = {
        gnu.format("Tool", "General Public License", "3"): ["GPL-3.0"],
        gnu.format("Tool", "General Public License", "2"): ["GPL-2.0"],
        gnu.format("Tool", "Lesser General Public License", "2.1"): ["LGPL-2.1"],
        gnu.format("Tool", "Affero General Public License", "3"): ["AGPL-3.0"],
        bsd2.replace("COPYRIGHT HOLDERS", "REGENTS"): ["BSD-2-Clause"],
        bsd3.replace("copyright holder nor", "University nor"): ["BSD-3-Clause"],
        license_texts.MIT_GRANT + license_texts.MIT_WARRANTY: ["MIT-0"],
        "Copyright (c) 2020 A. Author. " + license_texts.ISC.lower(): ["ISC"],
        license_texts.UNLICENSE + license_texts.MIT_WARRANTY: ["Unlicense"],
        bsd2 + " Parts are licensed under the Apache License, Version 2.0.": ["Apache-2.0", "BSD-2-Clause"],
        "The author disclaims all warranties with regard to this software including the manual.": [],
    }
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(texts.values()))


def test_fingerprints_follow_texts(documents):
    words = [f"w{i}" for i in range(40)]
    long = " the ".join(words)
    texts = [long, None, "", long, "no anchors here whatever", "%%", long.replace("w7 ", "new "), "日本 " * 9]
    ids = [5, 6, 9, 1000, 2**60, -4, 70, 71]
    rows = sorted(zip(ids, texts))
    got = {r.doc_id: r for r in spotsigs.edit_survival(documents(list(zip(ids, texts)))).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        n = len(text) // 4
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - n] + following[:n]).encode()).hexdigest()
    assert got[5].fingerprint == got[1000].fingerprint != got[70].fingerprint
    assert got[6].fingerprint == got[9].fingerprint and got[6].near_next == 1
    assert 0.5 < got[5].near_edited < 1


def test_neighbours_meet_across_ranges(spark):
    docs = spark.range(0, 9000, 3).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    got = {r.doc_id: r.next_text for r in spotsigs.with_next(docs).collect()}
    assert got == {i: str((i + 3) % 9000) for i in range(0, 9000, 3)}


def test_likeness_is_the_jaccard_coefficient(spark):
    rows = [([1, 2, 3], [2, 3, 4]), ([1], [1]), ([1], list(range(30))), (list(range(100)), list(range(50)))]
    sets = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>")
    got = sets.select(spotsigs.likeness(F.col("a"), F.col("b")), spotsigs.likeness(F.col("a"), F.col("b"), least=0.1)).collect()
    assert [r[0] for r in got] == [0.5, 1.0, 1 / 30, 0.5]
    assert [r[1] for r in got] == [0.5, 1.0, 0.0, 0.5]


def test_url_rules_and_words(spark):
    urls = {
        "http://A.com/x?y": ("a.com", "/x", "com/", "allow"),
        "http://b.example.com/en/1": ("b.example.com", "/en/1", "example.com/en/", "block"),
        "https://m.www.example.com/en/#t": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.net/fr/?q": ("notexample.net", "/fr/", "net/fr/", "block"),
        "http://cheappillsonline.org/buy": ("cheappillsonline.org", "/buy", None, "block"),
        "http://cheappills.org/shop": ("cheappills.org", "/shop", None, "block"),
        "http://cheapbooks.org/read?u=http://x": ("cheapbooks.org", "/read", None, "allow"),
        "http://city-library.org": ("city-library.org", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "-") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge(pages, url_filter.vocabulary_words()).collect()}
    assert got == dict(enumerate(urls.values()))


def test_clean_urls_of_rare_words_are_allowed(spark):
    rare = [w for w in url_filter.vocabulary_words() if len(w) > 6 and w not in url_filter.UNWANTED][-90:]
    urls = [f"http://{a}.org/{b}/{c}" for a, b, c in zip(rare[::3], rare[1::3], rare[2::3])]
    urls += ["http://city.org/news/water"] * 3000 + ["http://casino.org/play", "http://cheap-pills.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id for r in url_filter.judge(pages, url_filter.vocabulary_words()).where("verdict = 'block'").collect()}
    assert got == {len(urls) - 2, len(urls) - 1}


def test_names_are_split_into_likely_words():
    model = url_filter.UrlModel({"cheap": 5.0, "pills": 6.0, "pill": 6.5, "heap": 7.0, "s": 9.0})
    assert model.split("cheappills") == ["cheap", "pills"]
    assert model.split("qqcheapzz") == ["?", "cheap", "?"]


def test_empty_tables_give_no_rows(spark, documents, tmp_path):
    empty = documents([], ", lang string")
    definition = json.dumps(json.load(open(WORD_FILE, encoding="utf-8")))
    assert language.predict(empty, language.train(empty)).count() == 0
    assert bpe.encode_texts(empty, definition).count() == 0
    assert packing.pack(empty, packing.tokenizer_definition()).count() == 0
    assert licenses.find_licenses(empty).count() == 0
    assert spotsigs.edit_survival(empty).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    assert url_filter.judge(pages, ["a"]).count() == 0
    warc.write_archives(warc.resolve_revisits(pages), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0


def test_long_white_space_is_encoded_as_the_tokenizer_does():
    codec, tokenizer = packing.ChunkIds(packing.tokenizer_definition()), Tokenizer.from_file(BYTE_FILE)
    special = next(iter(codec.special))
    blanks = [" " * 12_001, "\n" * 12_001, "\u3000 \t" * 5_000]
    for text in [before + blank + after for blank in blanks for before in ("", "a", special) for after in ("", "b c", "1", special, "\x1cx")]:
        assert np.frombuffer(codec.encode(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(codec.encode("a" + " " * 3_000_000 + "b")) > 4_000_000
