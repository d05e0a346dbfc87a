"""Reusable DataFrame operators.

* ``visits`` - visit parsing, de-duplication and counts per teacher or pair.
* ``access`` - access-line parsing, de-duplication and accepted lines.
* ``ranges`` - IP rule parsing and validation, bucketed range lookup, run merging.
* ``ranking`` - counts, top-N per group, global top-k, distributed positions
  and running sums, ordered lists per group.
* ``words`` - word splitting, counting and heavy hitters.
* ``records`` - typed records from delimited text under a declared schema.
* ``sessions`` - inactivity-gap sessions that stay parallel for busy keys.
* ``linkrank`` - PageRank over an edge table.
* ``upsert`` - keyed count tables merged idempotently batch by batch.
"""
