"""End-to-end jobs.

Each report is a function ``f(spark, tables_dir) -> DataFrame`` over a folder holding the
project's tables (see ``citeweave.sources.tables``).  The preparation jobs also have
command-line entry points (``python -m citeweave.plans.<job> --help``) that read exports and
write new tables.  SQL constants beside a job state the same result in plain SQL over the
tables, and the tests compare the two.
"""
