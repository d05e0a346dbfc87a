"""The named jobs, each a function ``(spark, data_dir) -> DataFrame``.

* ``visits`` - popularity of teachers and subjects from the visit log.
* ``access`` - IP geolocation and traffic analysis of the access log.
* ``notes`` - word frequencies of the note lines.
* ``people`` - typed parsing and sorting of people records.
* ``merges`` - daily-batch count tables.
* ``exchange`` - database reads and appends.

The ``*_sql`` modules hold DuckDB SQL stating what each job returns; the
tests compare the jobs with it.
"""
