"""Paper id predicates.

The citation export writes a missing cited paper as the exact text ``NULL`` (and sometimes as
a real null).  Only those two mean "no target"; ``null`` in lower case and empty text are ids
like any other, compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The export's marker for a missing value, case-sensitive.
MISSING_MARKER = "NULL"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_target(cited) -> Column:
    """True when a citation row names a cited paper (not null and not the text NULL)."""
    c = _col(cited)
    return c.isNotNull() & (c != F.lit(MISSING_MARKER))


def missing_marker(c) -> Column:
    """True for a real null or the exact text NULL."""
    c = _col(c)
    return c.isNull() | (c == F.lit(MISSING_MARKER))
