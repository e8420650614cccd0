import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from roadsense.llm import exact_dedup, simhash, substring_dedup
from roadsense.llm.components import connected_components

SPACE = "[\x20\x09-\x0d]+"


def invented_texts(n, seed=1):
    """Made-up documents with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    passage = rng.choices(words, k=40)
    texts = [None, "", " ", "a", "a  b", "a b", "\x0b\x0c", "a b", "x " * 30, "x " * 50, "A " * 30]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.2:
            texts.append(rng.choice(texts))
        elif kind < 0.3:
            texts.append(re.sub(" ", "\n ", rng.choice(texts) or ""))
        elif kind < 0.5:
            copy = (rng.choice(texts) or "").split(" ")
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            own = rng.choices(words, k=rng.randint(1, 120))
            cut = rng.randint(0, 30)
            texts.append(" ".join(own + passage[cut : cut + rng.randint(0, 40)] + own[:9]))
    return list(enumerate(texts, start=-3))


def roots(n, linked):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return [find(i) for i in range(n)]


def test_simhash_groups_equal_brute_force(documents):
    rows = invented_texts(300)
    prints = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    expected = roots(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    docs = documents([(*r, 5) for r in rows], ", fp int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == len(rows)
    for (doc_id, _), fp, root in zip(rows, prints, expected):
        assert got[doc_id].fp % 2**64 == fp
        assert got[doc_id].component_id == rows[root][0]


def test_simhash_joins_large_dense_groups_without_all_pairs(spark):
    rng = random.Random(3)
    center = rng.getrandbits(63)
    fps = {center ^ 1 << rng.randrange(60) ^ 1 << rng.randrange(60) for _ in range(600)} | {rng.getrandbits(63) for _ in range(300)}
    fps = sorted(fps)
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in fps], "fp long"))
    pairs = [tuple(r) for r in links.collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    at = {x: i for i, x in enumerate(fps)}
    linked = {tuple(sorted((at[a], at[b]))) for a, b in pairs}
    expected = roots(len(fps), lambda i, j: (fps[i] ^ fps[j]).bit_count() <= 3)
    assert roots(len(fps), lambda i, j: (j, i) in linked) == expected


def test_every_close_pair_shares_the_nearest_anchor_of_one():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 1 << 32, 2000, dtype=np.uint64).astype(np.uint32)
    y = x ^ (np.uint32(1) << rng.integers(0, 32, 2000).astype(np.uint32))
    nearest = simhash.anchors_near(x)[0][1]
    assert np.bitwise_count(nearest ^ x).max() <= 1
    reached = np.zeros(len(x), bool)
    for at, anchor in simhash.anchors_near(y):
        assert (np.bitwise_count(anchor ^ y[at]) <= 2).all()
        reached[at] |= anchor == nearest[at]
    assert reached.all()


def test_simhash_rejects_distances_it_cannot_cover(spark):
    with pytest.raises(ValueError):
        simhash.fingerprint_links(spark.createDataFrame([(1,)], "fp long"), 4)


def test_components_of_paths_stars_and_cycles(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100), **dict.fromkeys(range(200, 203), 200)}


def test_exact_duplicates_equal_brute_force(documents):
    rows = invented_texts(400)
    plain = {i: re.sub(SPACE, " ", t or "") for i, t in rows}
    first, size = {}, Counter(plain.values())
    for i, text in plain.items():
        first.setdefault(text, i)
    docs = documents([(*r, True) for r in rows], ", old boolean")
    got = {r.doc_id: r for r in exact_dedup.deduplicate(docs).collect()}
    assert {i: (r.keep_id, r.group_size, r.digest.hex()) for i, r in got.items()} == {
        i: (first[t], size[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()
    }


def test_new_batch_keeps_what_the_snapshot_has(documents):
    snapshot, batch = documents([(10, "old text"), (11, "other")]), documents([(1, "old  text"), (2, "new"), (3, "new")])
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.deduplicate_batch(snapshot, batch).collect()}
    assert got == {10: (10, 2), 11: (11, 1), 1: (10, 2), 2: (2, 2), 3: (2, 2)}


def test_one_row_stays_for_each_text_with_repeated_or_no_ids(documents):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "c"), (None, "c"), (None, "d"), (None, "d"), (9, "b")]
    got = exact_dedup.deduplicate(documents(rows)).collect()
    assert len(got) == len(rows)
    found = sorted((r.keep_id or 0, r.group_size) for r in got if r.kept)
    assert found == [(0, 2), (1, 2), (2, 2), (2, 3)]


def test_texts_with_equal_digests_but_other_bytes_are_told_apart(documents, spark):
    docs = documents([(1, "a b"), (2, "a  b"), (3, "c"), (4, "d")])
    pairs = spark.createDataFrame([(2, 1), (4, 3)], "first_id long, old_id long")
    assert [tuple(r) for r in exact_dedup.same_bytes(pairs, docs).collect()] == [(2, 1)]


@pytest.mark.parametrize("n", [1, 2, 3, 50, 5000, 120_000])
def test_binary_fuse_filter_finds_its_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n)
    found = exact_dedup.build_filter(keys)
    assert exact_dedup.in_filter(keys, *found).all()
    others = np.random.default_rng(n + 1).integers(-(1 << 62), 1 << 62, 100_000)
    assert exact_dedup.in_filter(others, *found).mean() < 0.01
    assert n < 5000 or len(found[3]) < 1.4 * n


@pytest.mark.parametrize("block_bytes, common", [(8 << 20, 50_000), (3000, 50_000), (3000, 3)])
def test_repeated_passages_equal_brute_force(documents, monkeypatch, block_bytes, common):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substring_dedup, "COMMON_ANCHOR", common)
    rows = invented_texts(400)
    random.Random(2).shuffle(rows)
    words = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeated(documents([(*r, "kept") for r in rows], ", ids string")).collect()}
    assert len(got) == len(rows)
    assert sum(r.n_removed for r in got.values()) > 1000
    for i, own in words.items():
        covered = set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < i:
                covered.update(range(k, k + 13))
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(covered))
        assert got[i].text == " ".join(w for k, w in enumerate(own) if k not in covered)
        assert got[i].rest.ids == "kept"


def test_texts_that_meet_by_an_equal_hash_are_compared_by_their_words():
    texts = [" ".join(f"w{i}x{k}" for k in range(40)).encode() for i in range(20)]
    docs = pa.table({"doc_id": range(20), "text": [t.decode() for t in texts]})
    marks = substring_dedup._batch("doc_group", list(substring_dedup._packed(np.zeros(20, int), np.arange(20), np.full(20, 15))))
    pieces = substring_dedup._pieces(docs, marks, 13, 1, np.zeros(0, np.uint64)).to_pylist()
    assert len(pieces) == 20 and {r["block"] for r in pieces} == {0}
    reference = {}
    assert not any(substring_dedup.factors(r["words"], r["doc_id"], reference, 13) for r in pieces)


def test_repeated_passages_with_repeated_rows_and_no_ids(documents):
    text = " ".join(f"word{k}" for k in range(20))
    rows = [(1, text), (2, text + " more"), (2, text + " more"), (None, text), (None, None), (3, None)]
    got = substring_dedup.remove_repeated(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 0, 0), (0, 20, 0), (1, 20, 0), (2, 21, 20), (2, 21, 20), (3, 0, 0)]


def test_passages_are_parsed_into_the_longest_factors():
    reference = {}
    assert substring_dedup.factors(b"a b c d e f", 1, reference, 3) == []
    assert substring_dedup.factors(b"x b c d e y d e f", 2, reference, 3) == [(1, 5), (6, 9)]


def test_empty_tables_give_no_rows(documents):
    empty = documents([])
    assert simhash.near_duplicates(empty).count() == 0
    assert exact_dedup.deduplicate(empty).count() == 0
    assert substring_dedup.remove_repeated(empty).count() == 0
