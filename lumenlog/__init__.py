"""lumenlog: batch and streaming analytics for course-site logs on Apache Spark.

The library turns raw text inputs (URL visit logs, pipe-delimited access logs,
IP range files, free-text notes and delimited people records) into typed
tables, rankings and counts.  Every job is a Spark DataFrame plan: parsing is
done with built-in column expressions, grouping with shuffles that combine on
the map side, and ranking with windows that Spark can limit per group.

Layout:

* ``lumenlog.functions`` - column expressions (splitting, URL parts, IP
  numbers, strict number parsing, UTC time helpers).
* ``lumenlog.sources`` - readers and writers (parquet tables, text lines,
  JDBC, partitioned folders).
* ``lumenlog.operators`` - reusable DataFrame operators (ranking, range
  lookup, word splitting, record parsing, sessions, link ranking, merges).
* ``lumenlog.plans`` - the named jobs, one function per job taking
  ``(spark, data_dir)`` plus the SQL used to cross-check them.
* ``lumenlog.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
