"""URL filter: fixed rules first, then a naive Bayes model of the words in host and path.

Host names run words together. A unigram model splits them: of all ways to cut a
name into words, Viterbi's algorithm finds the most likely one. The classifier is
trained on the same URLs. Those whose words name an unwanted trade are its examples
for blocking, all others its examples for allowing, and it learns from them which
further words go with either.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm.common import PAGES, sliced

# Rules as (rule, verdict): a host, then the start of a path.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# Words of trades that a training corpus leaves out; their URLs serve as examples.
UNWANTED = (
    "adult", "porn", "sex", "xxx", "escort", "casino", "poker", "slots", "bet", "bets", "betting", "gambling",
    "jackpot", "lottery", "pills", "pharmacy", "viagra", "cialis", "spam", "malware", "warez", "torrent", "crack",
    "ads", "adserver", "tracker", "clickbait", "payday", "loans",
)
WORD_VOCABULARY = "word_bpe_49k.json"
LONGEST_WORD = 24
OTHER = "?"
# Log odds above which a URL is blocked.
THRESHOLD = 0.0


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Lower-case host and path; both empty for null and for URLs without ``://``."""
    whole = F.coalesce(F.col(url), F.lit(""))
    host, path = (F.regexp_extract(whole, "://([^/?#]*)([^?#]*)", i) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits: its host or a subdomain, and the start of the path."""
    found = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


@dataclass
class UrlModel:
    costs: dict[str, float]  # of each known word, as negative log probability
    odds: dict[str, float] = field(default_factory=dict)  # of blocking, as log ratio for each word
    prior: float = 0.0  # log ratio of blocked to allowed URLs
    unwanted: frozenset[str] = frozenset()
    seen: dict[str, list[str]] = field(default_factory=dict)

    def split(self, name: str) -> list[str]:
        """The most likely words of a run of letters; what no word covers is ``?``."""
        words = self.seen.get(name)
        if words is None:
            unknown = max(self.costs.values()) + 5
            best, step = [0.0], [0]
            for end in range(1, len(name) + 1):
                options = [(best[end - 1] + unknown, -1)]
                for start in range(max(0, end - LONGEST_WORD), end):
                    cost = self.costs.get(name[start:end])
                    if cost is not None:
                        options.append((best[start] + cost, start))
                cost, start = min(options)
                best.append(cost)
                step.append(start)
            words, end = [], len(name)
            while end:
                start = step[end]
                words.append(name[start:end] if start >= 0 else OTHER)
                end = start if start >= 0 else end - 1
            words.reverse()
            words = [w for w, before in zip(words, [None, *words]) if w != OTHER or before != OTHER]
            if len(self.seen) > 100_000:
                self.seen.clear()
            if len(name) < 64:
                self.seen[name] = words
        return words

    def words(self, host: str, path: str) -> list[str]:
        """All words of a host and path, cut at everything but letters first."""
        return [w for name in re.findall("[a-z]+", f"{host} {path}".lower()) for w in self.split(name)]

    def score(self, words: list[str]) -> float:
        """Log odds that a URL with these words is to be blocked; 0 without any word.

        The prior tells how rare blocked URLs are among those of which nothing is known.
        An unwanted word already settles that, so it does not count there.
        """
        if not words:
            return 0.0
        return sum(self.odds.get(w, 0.0) for w in words) + (self.prior if self.unwanted.isdisjoint(words) else 0.0)


def word_costs(urls: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Unigram costs of the vocabulary's words, most frequent word first.

    A word counts by its rank in the vocabulary and by how often it stands alone in
    the hosts and paths of ``urls``.
    """
    alone = urls.select(F.explode(F.split(F.lower(F.concat_ws(" ", "host", "path")), "[^a-z]+")).alias("word"))
    known = urls.sparkSession.createDataFrame([(w,) for w in vocabulary], "word string")
    found = {r["word"]: r["count"] for r in alone.groupBy("word").count().join(known, "word").collect()}
    total = sum(found.values()) or 1
    weight = {w: 1 / (i + 10) + found.get(w, 0) / total for i, w in enumerate(vocabulary)}
    whole = sum(weight.values())
    return {w: -math.log(x / whole) for w, x in weight.items()}


def train(urls: DataFrame, vocabulary: list[str], unwanted=UNWANTED) -> UrlModel:
    """Fit the word splitter and the classifier on all URLs (columns host and path).

    Only counts for words of the vocabulary reach the driver. Both classes are smoothed
    with one count for each distinct word, dealt out by how frequent the words are
    overall. A word that no blocked URL has therefore never speaks for blocking,
    however few URLs are blocked.
    """
    vocabulary = list(dict.fromkeys([*vocabulary, *unwanted]))
    model = UrlModel(word_costs(urls, vocabulary))

    def count(batches):
        found = Counter()
        for batch in sliced(batches, 4096):
            for host, path in zip(*(c.to_pylist() for c in batch.columns)):
                words = model.words(host, path)
                bad = not set(unwanted).isdisjoint(words)
                found.update((w, bad) for w in words)
                found["", bad] += bool(words)  # URLs
        rows = [{"word": w, "bad": bad, "n": n} for (w, bad), n in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("word", pa.string()), ("bad", pa.bool_()), ("n", pa.int64())]))

    counts = urls.select("host", "path").mapInArrow(count, "word string, bad boolean, n long")
    by = {True: Counter(dict.fromkeys(unwanted, 1)), False: Counter()}
    for r in counts.groupBy("word", "bad").agg(F.sum("n").alias("n")).collect():
        by[r["bad"]][r["word"]] += r["n"]
    model.prior = math.log((by[True].pop("", 0) + 1) / (by[False].pop("", 0) + 1))
    model.unwanted = frozenset(unwanted)
    words = by[True].keys() | by[False].keys()
    total = {bad: sum(found.values()) for bad, found in by.items()}
    spread = len(words) / sum(total.values())

    def share(word: str, bad: bool) -> float:
        return (by[bad][word] + spread * (by[True][word] + by[False][word])) / (total[bad] + len(words))

    model.odds = {w: math.log(share(w, True) / share(w, False)) for w in words}
    model.seen = {}
    return model


def judge(pages: DataFrame, vocabulary: list[str], id_col: str = "page_id", url_col: str = "url", rules=RULES) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, score)`` for every URL.

    The verdict is the longest fitting rule's. Where none fits, ``rule`` is null and
    the model decides: ``block`` if its log odds ``score`` are positive. URLs without
    any word are allowed.
    """
    host, path = url_parts(url_col)
    urls = pages.select(F.col(id_col).cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    model = train(urls, vocabulary)

    def run(batches):
        for batch in sliced(batches, 4096):
            hosts, paths = (c.to_pylist() for c in batch.columns[1:3])
            scores = pa.array([model.score(model.words(h, p)) for h, p in zip(hosts, paths)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], ["page_id", "host", "path", "score"])

    scored = urls.mapInArrow(run, "page_id long, host string, path string, score double")
    rule = F.col("rule")
    decided = F.coalesce(*(F.when(rule == r, F.lit(v)) for r, v in rules), F.when(F.col("score") > THRESHOLD, "block"), F.lit("allow"))
    ruled = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    return ruled.select("page_id", "host", "path", "rule", decided.alias("verdict"), "score")


def vocabulary_words(path: str | None = None) -> list[str]:
    """Whole words of a word-level tokenizer file, which lists frequent ones first."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    return [t[:-4] for t in sorted(vocab, key=vocab.get) if re.fullmatch("[a-z]{2,24}</w>", t)]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(spark.read.parquet(f"{data_dir}/{PAGES}"), vocabulary_words())
