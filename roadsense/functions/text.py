"""Text normalisation of incident categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from cause text: ASCII controls tab to carriage return,
# the separators 0x1C-0x1F, space, and the Unicode space characters.
WHITE_SPACE = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_EDGE_SPACE = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_cause(c: Column) -> Column:
    """Lower-case and strip a raw cause; null becomes ``others``, blank stays empty."""
    return F.coalesce(strip_unicode(F.lower(c)), F.lit("others"))
