"""Document fingerprints from spot signatures.

A signature is a common word and the content words that follow it. Common words are
spread evenly over running text but rare in menus and lists, so the set of signatures
describes what a document says. Sets are alike by their Jaccard coefficient. Where only
likeness from some bound on is wanted, sets are parted by length: two sets more than one
part apart cannot reach the bound and are not compared at all.

Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsense.llm.common import DOCUMENTS

# Common words of English, German, French and Spanish that serve as anchors.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this",
    "to", "was", "with", "das", "dem", "den", "der", "des", "die", "ein", "eine", "im", "ist", "mit", "nicht", "und",
    "von", "zu", "au", "dans", "du", "est", "et", "la", "le", "les", "pour", "que", "un", "une", "con", "de", "del",
    "el", "en", "es", "los", "no", "por", "se", "una", "y",
)
CHAIN = 2  # content words after an anchor
REACH = 6  # words within which they are looked for
RANGES = 2000  # of document ids, at most; each is one sorted group of neighbours


def signatures(text: Column) -> Column:
    """The set of a text's signatures as hashes.

    Texts without an anchor take every word as one. Texts without any word have one
    signature, the hash of the text itself. Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")

    def chains(w: Column, only_anchors: bool) -> Column:
        def chain(word: Column, i: Column) -> Column:
            content = F.filter(F.slice(w, i + 2, REACH), lambda x: ~x.isin(*ANCHORS))
            found = F.xxhash64(word, F.get(content, F.lit(0)), F.get(content, F.lit(CHAIN - 1)))
            return F.when(word.isin(*ANCHORS), found) if only_anchors else found

        return F.array_distinct(F.array_compact(F.transform(w, chain)))

    def whole(w: Column) -> Column:
        return F.when(F.exists(w, lambda x: x.isin(*ANCHORS)), chains(w, True)).otherwise(
            F.when(F.size(w) > 0, chains(w, False)).otherwise(F.array(F.xxhash64(text)))
        )

    return F.transform(F.array(words), whole)[0]  # the words are named once and split once


def fingerprint(signature_set: Column) -> Column:
    """A set of signatures as text: its size and a digest, both in hex."""
    digest = F.xxhash64(F.array_sort(signature_set))
    return F.concat_ws("-", F.lower(F.hex(F.size(signature_set))), F.lpad(F.lower(F.hex(digest)), 16, "0"))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard coefficient of two sets, 0 where it is below ``least``.

    The length parts grow by the factor ``1 / least``. Sets that are not in the same
    or in neighbouring parts, or whose lengths alone rule it out, are not intersected.
    Without a bound every coefficient is exact, however small.
    """
    shared = F.transform(F.array(F.size(F.array_intersect(a, b))), lambda n: n / (F.size(a) + F.size(b) - n))[0]
    if least <= 0:
        return shared

    def part(s: Column) -> Column:
        return F.floor(F.log(F.greatest(F.size(s), F.lit(1)).cast("double")) / F.log(F.lit(1 / least)))

    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    possible = (F.abs(part(a) - part(b)) <= 1) & (shorter >= least * longer)
    return F.when(possible, F.when(shared >= least, shared).otherwise(0.0)).otherwise(F.lit(0.0))


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` to ``(doc_id, text)``: the text of the next larger id.

    The last document is followed by the first. Ids are cut into ranges of equal
    numbers of documents. The first document of each range is copied to the end of the
    range before, so that all neighbours meet in one shuffle and no range is large.
    """
    n = docs.count()
    ranges = max(1, min(RANGES, n // 500))
    shares = F.array(*(F.lit(i / ranges) for i in range(ranges)))
    cuts = docs.agg(F.percentile_approx("doc_id", shares, F.lit(10 * ranges + 10_000)), F.min("doc_id")).first()
    starts = sorted({*(cuts[0] or []), cuts[1]} - {None})
    bounds = F.array(*map(F.lit, starts)).cast("array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))))
    # Binary search for the last range that starts at or before the id.
    own = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) <= F.col("doc_id"), at + step).otherwise(at)
    )
    placed = docs.select("doc_id", "text", own.alias("range"))
    first = F.get(bounds, F.col("range")) == F.col("doc_id")
    before = F.pmod(F.col("range") - 1, F.lit(max(1, len(starts))))
    copies = F.when(first, F.array(F.struct("range", F.lit(False).alias("copy")), F.struct(before.alias("range"), F.lit(True).alias("copy"))))
    copies = copies.otherwise(F.array(F.struct("range", F.lit(False).alias("copy"))))
    rows = placed.select("doc_id", "text", F.explode(copies).alias("at")).select("doc_id", "text", "at.*")
    order = Window.partitionBy("range").orderBy("copy", "doc_id")
    return rows.withColumn("next_text", F.lead("text").over(order)).where("not copy").drop("copy", "range")


def edited(text: Column, following: Column) -> Column:
    """The text with its last quarter replaced by as much of the following text's start."""
    quarter = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - quarter), F.substring(following, F.lit(1), quarter))


def edit_survival(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``: likeness to the edited text and to the next document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(rows).withColumn("edited", edited(F.col("text"), F.col("next_text")))
    sets = rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        signatures(F.col("text")).alias("own"),
        signatures(F.col("edited")).alias("other"),
        signatures(F.col("next_text")).alias("next"),
    )
    return sets.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and the next document."""
    return edit_survival(spark.read.parquet(f"{data_dir}/{DOCUMENTS}"))
