"""Lenient publication-date parsing.

Export dates come as ``YYYY-MM-DD``, optionally followed by a time, as a bare year, as a
year and month, or as junk (``NULL``, ``0000-00-00``, impossible days such as ``2019-02-30``).
Readable forms give a date (a bare year is 1 January, a year and month the first of that
month); everything else gives null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted layouts after trimming surrounding white space.
FULL_DATE = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$"
YEAR_MONTH = r"^\d{4}-\d{2}$"
YEAR_ONLY = r"^\d{4}$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_pub_date(c) -> Column:
    s = strip_space(F.col(c) if isinstance(c, str) else c)
    iso = F.when(s.rlike(FULL_DATE), F.regexp_extract(s, FULL_DATE, 1)) \
        .when(s.rlike(YEAR_MONTH), F.concat(s, F.lit("-01"))) \
        .when(s.rlike(YEAR_ONLY), F.concat(s, F.lit("-01-01")))
    return F.try_to_date(iso, "yyyy-MM-dd")
