"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.session import scratch_path

DOCUMENTS = "documents.parquet"
PAGES = "pages.parquet"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and return it as read back.

    Later steps read the files, so a lost executor never causes the work before
    this point to be done again, and values that depend on task numbers stay fixed.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(df: DataFrame, text_col: str = "text") -> int:
    """Total UTF-8 bytes of the text column, 0 for an empty table."""
    return df.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0


def sliced(batches, rows: int = 256):
    """Cut Arrow batches into pieces of at most ``rows`` rows to bound memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def split_words(text: bytes | None, table: bytes, piece: int = 4 << 20):
    """Words of a text in lists, each from about ``piece`` bytes; null has none.

    ``table`` translates every byte and must turn all that parts words into a space.
    """
    text = (text or b"").translate(table)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + piece)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end
