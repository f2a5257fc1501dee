"""Tables of many files, interrupted writes, late batches and odd ids."""

import datetime

import pytest
from pyspark.sql import functions as F

COLUMNS = ("uid string, title string, pub_date string, doi string, title_source string, subject_extended string,"
           " subject_traditional string, doc_type string, exported_at timestamp")


def _paper(title, day):
    return ("CX:1", title, None, None, None, None, None, None, datetime.datetime(2020, 1, day))


def test_white_space_of_any_kind_is_trimmed(spark):
    from citeweave.functions.text import venue_key
    rows = spark.createDataFrame([("\tNature ",), (" nature",)], "v string").select(venue_key(F.col("v")).alias("k"))
    assert rows.distinct().count() == 1
