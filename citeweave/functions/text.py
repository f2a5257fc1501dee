"""Text expressions for titles, venues, subjects and document types."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A title token is a maximal run of Unicode letters and digits, or any other single character
# that is not white space.  (?U) makes \s match Unicode white space too.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"

# Runs of characters that are neither letters nor digits, collapsed when normalising titles.
NON_WORD_RUN = r"(?U)[^\p{L}\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_tokens(c) -> Column:
    """Array of tokens in order of appearance; an empty array for a null or blank title."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def normalise_title(c) -> Column:
    """Lower case, every run of non-letter, non-digit characters made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), NON_WORD_RUN, " "))


def is_blank(c) -> Column:
    """Null, empty, only white space, or the export's NULL marker."""
    c = _col(c)
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s", "") == "") | (c == F.lit("NULL"))


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(~is_blank(c), c)


def strip(c) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def present_key(c) -> Column:
    """Text trimmed and lower-cased for comparison; null for null, empty and NULL in any case."""
    v = F.lower(strip(c))
    return F.when((v != "") & (v != "null"), v)


def venue_key(c) -> Column:
    """Venue name for comparison; null where there is none."""
    return present_key(c)


def is_review(c) -> Column:
    """True for the document type Review (trimmed, any case); null when the type is null."""
    return F.lower(strip(c)) == F.lit("review")


def subject_categories(c) -> Column:
    """Distinct categories of a ';'-joined subject list, trimmed, without empty pieces and NULL."""
    pieces = F.transform(F.split(_col(c), ";"), strip)
    kept = F.filter(pieces, lambda p: (p != "") & (p != "NULL"))
    return F.array_distinct(F.coalesce(kept, F.array().cast("array<string>")))
