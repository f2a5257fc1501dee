"""citeweave: Spark jobs that prepare and analyse large bibliographic citation networks.

The package is organised by what the code is:

* ``functions``  column expressions (id sentinels, date parsing, title tokens, venues)
* ``sources``    readers and writers (Parquet tables, TSV exports, JDBC, Pajek text)
* ``operators``  DataFrame -> DataFrame building blocks (edges, papers, clusters, graph work)
* ``plans``      end-to-end jobs with command-line entry points, and one function per
                 report of the form ``f(spark, tables_dir) -> DataFrame``
* ``streaming``  Structured Streaming jobs over the export streams
"""

__version__ = "0.1.0"
