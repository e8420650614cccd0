"""Audit of how far each source's vocabulary is from that of its language.

A source whose words are unlike those of the other sources in its language is often
machine-made, off topic or labelled with the wrong language. Texts are cut into terms by
one translation table, which lowers letters and blanks everything that parts terms.
Each document's terms are counted on their own, so that both occurrences and documents
add up, and a task merges its documents' counts before anything is shuffled.

All shares are integers, billionths with additive smoothing, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsense.llm.common import DOCUMENTS, sliced, split_words, stored
from roadsense.session import broadcast_if_small

# A term counts for a language when so many of its documents have it.
MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
# Terms whose shares are compared in one task.
BLOCK_TERMS = 200_000
# Counts that a task holds before it passes them on.
HELD_COUNTS = 300_000

LOWER_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, count, documents)`` of a table with text, lang and source.

    Nulls count as empty strings. A term is a run of letters and characters beyond
    ASCII. Every group also has a row with the empty term and no count.
    """

    def rows(counts, documents):
        for (lang, source), found in counts.items():
            terms = pa.array(list(found), pa.binary()).cast(pa.string())
            n = len(terms)
            columns = [pa.array([lang] * n), pa.array([source] * n), terms, pa.array(list(found.values()), pa.int64())]
            within = documents[lang, source]
            columns.append(pa.array([within[t] for t in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])

    def run(batches):
        counts, documents = defaultdict(Counter), defaultdict(Counter)
        for batch in sliced(batches):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = Counter({b"": 0})
                for words in split_words(text, LOWER_LETTERS):
                    found.update(words)
                counts[lang, source].update(found)
                documents[lang, source].update(found.keys())
            if sum(map(len, counts.values())) > HELD_COUNTS:
                yield from rows(counts, documents)
                counts.clear()
                documents.clear()
        yield from rows(counts, documents)

    plain = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.col("text").cast("binary"))
    schema = "lang string, source string, term string, count long, documents long"
    found = plain.mapInArrow(run, schema).groupBy("lang", "source", "term")
    return found.agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths; whole numbers throughout."""
    return F.expr(f"1 + (1000000000BD * ({count} + {SMOOTHING})) div ({total} + {SMOOTHING} * terms)")


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: distance between any two sources of a language.

    ``shares`` has the terms that a source uses, with a number of their own for each
    ``term``; all other sources have the share of a term they never use.
    """
    blocks = F.expr(f"terms div {BLOCK_TERMS} + 1")
    terms = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "share")
    sources = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    sources = sources.select("lang", "block", "source", F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0).alias("unused"))

    def compare(key, used, known):
        lang = key[0].as_py()
        known = known.sort_by("source")
        names, unused = known["source"].to_pylist(), known["unused"].to_numpy()
        place = {name: i for i, name in enumerate(names)}
        column = np.array([place[s] for s in used["source"].to_pylist()], np.int64)
        term = np.unique(np.array(used["term"].to_pylist(), object), return_inverse=True)[1] if used.num_rows else column
        order = np.argsort(term, kind="stable")
        term, column, share = term[order], column[order], used["share"].to_numpy()[order]
        total = np.zeros((len(names), len(names)), np.int64)
        step = max(1, (1 << 22) // len(names))
        for first in range(0, int(term[-1]) + 1 if len(term) else 0, step):
            at = slice(*np.searchsorted(term, (first, first + step)))
            table = np.tile(unused, (int(term[at][-1]) - first + 1, 1))
            table[term[at] - first, column[at]] = share[at]
            for i in range(len(names)):
                total[i] += np.abs(table - table[:, i : i + 1]).sum(axis=0)
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        found = [pa.array([lang] * len(a), pa.string()), *(pa.array([names[i] for i in x], pa.string()) for x in (a, b))]
        return pa.table([*found, pa.array(total[a, b], pa.int64())], ["lang", "source", "item", "value"])

    pairs = terms.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
    found = pairs.applyInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between sources, and the terms that set each source apart.

    Returns ``(lang, source, part, item, value, rank)`` for each source of each
    language. Part ``pair`` has every other source of the language with the summed
    difference of their shares of all kept terms. Part ``term`` has up to ``top_terms``
    terms that the source uses more than its language does, with the excess. Ranks
    start at 1 with the largest value; equal values stand in the order of their items.
    Null columns count as empty strings. An empty table gives no rows, and a source
    without terms still has its pairs.
    """
    counts = stored(term_counts(docs), "terms")
    words = counts.where("term != ''")
    kept = words.groupBy("lang", "term").agg(F.sum("count").alias("all"), F.sum("documents").alias("documents"))
    kept = stored(kept.where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")
    used = words.join(kept, ["lang", "term"]).select("lang", "source", "term", "count", "all")
    used = stored(used, "used-terms")

    languages = kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("all").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
    groups = stored(groups.join(languages, "lang", "left").fillna(0), "sources")

    shares = used.join(broadcast_if_small(groups), ["lang", "source"])
    shares = shares.withColumns({"share": _share("count", "total"), "expected": _share("`all`", "lang_total")})
    excess = (F.col("share") - F.col("expected")).alias("value")
    terms = shares.where("share > expected").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess)
    pairs = _distances(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of the documents table are from one another, by language."""
    return divergence(spark.read.parquet(f"{data_dir}/{DOCUMENTS}"))
