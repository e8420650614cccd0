import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from roadsense.llm import importance, source_audit, suffix_dedup


def test_suffix_array_equals_sorting():
    rng = random.Random(5)
    for n in range(1, 300):
        symbols = [rng.randint(1, rng.choice((1, 2, 4, 50))) for _ in range(n - 1)] + [0]
        assert suffix_dedup.suffix_array(symbols) == sorted(range(n), key=lambda i: symbols[i:])


def brute_removal(rows, window):
    count = Counter()
    data = {i: (t or "").encode() for i, t in rows}
    for text in data.values():
        count.update(text[k : k + window] for k in range(len(text) - window + 1))
    out = {}
    for i, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - window + 1):
            if count[text[k : k + window]] > 1:
                gone[k : k + window] = b"\1" * window
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out[i] = len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept
    return out


def invented_texts(seed):
    """Made-up texts with copies, shared passages, runs of one letter and repeats within a text."""
    rng = random.Random(seed)
    passage = "".join(rng.choices("abcdé ", k=150))
    texts = [None, "", "a", "a" * 300, "a" * 24, "ab" * 120, "abc" * 90 + "x", passage, passage + "!"]
    for _ in range(60):
        own = "".join(rng.choices("abcdefgh", k=rng.randint(1, 90)))
        cut = rng.randint(0, 120)
        texts.append(own + passage[cut : cut + rng.randint(0, 60)] + own[: rng.randint(0, 60)])
    texts += [rng.choice(texts) for _ in range(20)]
    return list(enumerate(texts, start=-3))


@pytest.mark.parametrize("window, common", [(24, 2000), (24, 3), (45, 2000)])
def test_repeated_strings_equal_brute_force(documents, monkeypatch, window, common):
    monkeypatch.setattr(suffix_dedup, "COMMON_ANCHOR", common)
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 200)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(suffix_dedup, "REMEMBERED_BYTES", 500)
    rows = invented_texts(window)
    docs = documents([(*r, 1, 2) for r in rows], ", first int, runs int").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in suffix_dedup.remove_repeated(docs, window).collect()}
    assert got == brute_removal(rows, window)


def test_repeated_strings_of_an_empty_table(documents):
    assert suffix_dedup.remove_repeated(documents([])).collect() == []


def test_crcs_of_runs_follow_from_two_prefixes():
    rng = random.Random(2)
    words = [bytes(rng.choices(range(33, 256), k=rng.choice((1, 2, 9, 400)))) for _ in range(60)]
    for n, found in enumerate(importance.run_crcs(words, 4), 1):
        assert found.tolist() == [crc32(b" ".join(words[i : i + n])) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("most", [1, 3])
def test_resampling_equals_brute_force(spark, documents, monkeypatch, most):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", 7)
    rng = random.Random(most)
    words = ["Alpha", "béta", "x9", "GAMMA", "delta", "e"]
    rows = [(i, " -\n".join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(80)] + [(90, None), (91, "?!")]
    target = [("alpha, x9 delta",), ("x9 x9",), (None,)]
    buckets = 50

    def features(text):
        found = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        runs = [b" ".join(found[i : i + n]) for n in range(1, most + 1) for i in range(len(found) - n + 1)]
        return len(found), [crc32(r) % buckets for r in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([r[1] for r in rows], [r[0] for r in target]))
    all_s, all_t = s.total() + buckets, t.total() + buckets
    expected, able = {}, []
    for i, text in rows:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(found), weight, score, None]
        if n_words >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: len(able) * 10 // 100], 1):
        expected[i][3] = rank
    docs = documents([(*r, 1) for r in rows], ", score int")
    got = importance.resample(docs, spark.createDataFrame(target, "text string"), most, buckets)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == expected


def test_resampling_of_an_empty_table(spark, documents):
    assert importance.resample(documents([]), spark.createDataFrame([], "text string")).collect() == []


def test_source_distances_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["Straße", "the", "THE", "of", "it's", "été", "zz", "q", "ÀB"]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), " 7".join(rng.choices(words, k=rng.randint(0, 12))), 1)
        for _ in range(200)
    ]
    rows += [("en", "rare", None, 1), ("xx", "a", "lone", 1), ("xx", "b", "lone", 1)]
    counts, within, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text, _ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        counts[lang, source].update(found)
        within[lang].update(set(found))
        groups[lang].add(source)
    expected = set()
    for lang, sources in groups.items():
        kept = [w for w, n in within[lang].items() if n >= 30]

        def shares(found):
            total = sum(found[w] for w in kept)
            return {w: 1 + 10**9 * (found[w] + 5) // (total + 5 * len(kept)) for w in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o) for o in sources - {s}]
            terms = [(q[w] - p[s][w], w.decode()) for w in kept if counts[lang, s][w] and p[s][w] > q[w]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:2])):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                expected |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term int")
    got = [tuple(r) for r in source_audit.divergence(docs, top_terms=2).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert source_audit.divergence(docs.where("false")).collect() == []
