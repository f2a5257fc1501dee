"""Column expressions shared by the jobs.  All are built-in Spark SQL functions, so they
stay inside whole-stage code generation."""

from citeweave.functions.ids import has_target, missing_marker
from citeweave.functions.dates import parse_pub_date
from citeweave.functions.text import (TOKEN_PATTERN, title_tokens, normalise_title, venue_key,
                                      is_review, subject_categories, blank_to_null, is_blank)

__all__ = ["has_target", "missing_marker", "parse_pub_date", "TOKEN_PATTERN", "title_tokens",
           "normalise_title", "venue_key", "is_review", "subject_categories", "blank_to_null",
           "is_blank"]
