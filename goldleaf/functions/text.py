"""Text helpers shared by cleaning, joins and checks.

The source systems compare text ignoring letter case and trailing spaces.
Spark compares bytes exactly, so keys are *folded* before they are joined,
grouped or partitioned, and the original text is what gets reported.
Spark's ``trim``/``rtrim`` remove the space character U+0020 only; tabs and
carriage returns are kept, which is the behaviour the cleaning rules expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnOrName) -> Column:
    """Comparison form of a key: upper case, trailing spaces removed.

    Leading spaces still matter. NULL stays NULL, so NULL keys never match.
    """
    return F.upper(F.rtrim(_col(c)))


def norm(c: ColumnOrName) -> Column:
    """Form used to read a code: spaces trimmed at both ends, upper case."""
    return F.upper(F.trim(_col(c)))


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.trim(_col(c))


def padded(c: ColumnOrName, trailing: bool = False) -> Column:
    """True when the text begins with a space.

    By default trailing spaces alone do not count, matching the source's
    comparison rules; ``trailing=True`` applies the stricter test that flags
    either end. NULL gives NULL, which filters treat as false.
    """
    c = _col(c)
    if trailing:
        return c != F.trim(c)
    return F.rtrim(c) != F.trim(c)


def blank(c: ColumnOrName) -> Column:
    """True for a non-NULL text that is empty once spaces are trimmed."""
    return F.trim(_col(c)) == F.lit("")
