"""Time text parsing that does not depend on the session time zone.

Incident exports carry times as text, mostly ``YYYY-MM-DD HH:MM:SS`` but also
with ``T``, a fraction, ``Z`` or a ``+05:30`` style offset, plus junk. Each
value is parsed on its own: one regular expression admits the text and cuts off
its offset, a cast reads the time as written (and nulls impossible dates), and the
offset is subtracted to give UTC as ``timestamp_ntz``.

A row has five such times, and the JVM never compiles a generated method above 8,000
bytes, which then runs many times slower. So these expressions are kept short.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, space or T, time, optional fraction of up to 6 digits; then an optional Z or offset.
_WRITTEN = r"(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?"
_ZONE = r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"
TIME_PATTERN = rf"^{_WRITTEN}{_ZONE}\z"


def written_local_time(c: Column) -> Column:
    """The wall-clock time as written in the text, before any offset is removed."""
    return F.regexp_extract(F.trim(c), rf"^({_WRITTEN}){_ZONE}\z", 1).try_cast("timestamp_ntz")


def parse_utc(c: Column) -> Column:
    """Parse raw time text to a UTC ``timestamp_ntz``; anything invalid gives null."""
    # Only an offset has a sign six places before the end: "+05:30".
    offset = F.substring(F.trim(c), -6, 6)
    east = F.when(offset.rlike("^[+-]"), F.concat(offset, F.lit(":00")).try_cast("interval hour to second"))
    return written_local_time(c) - F.coalesce(east, F.expr("interval '0:00:00' hour to second"))
