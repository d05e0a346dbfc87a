"""Subject and teacher from a raw visit URL.

A visit URL looks like ``scheme://<subject>.<domain>[:port]/[course/]<teacher>``.
It is split on ``/`` (not parsed as a URL), so everything is kept exactly as
written: case, spaces, carriage returns, ports, query strings and fragments.
With fewer than three fields the URL is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumenlog.functions.fields import field, last_field, split_fields


def url_subject_teacher(url: Column | str) -> tuple[Column, Column, Column]:
    """Return ``(subject, teacher, ok)`` columns for a URL column.

    ``subject`` is the host field up to its first ``.`` (the whole field when
    it has none), ``teacher`` the last field; both are null and ``ok`` false
    when fewer than three fields remain.
    """
    parts = split_fields(url, "/")
    ok = F.coalesce(F.size(parts) >= 3, F.lit(False))
    host = field(parts, 3)
    subject = F.when(ok, F.substring_index(host, ".", 1))
    teacher = F.when(ok, last_field(parts))
    return subject, teacher, ok


def percent_decoded(field: Column) -> Column:
    """A percent-encoded field as text, or as written where its bytes are not UTF-8."""
    text = F.try_url_decode(F.replace(field, F.lit("+"), F.lit("%2B")))
    # the decoder marks bytes that are not UTF-8 with U+FFFD
    marks = F.length(F.regexp_replace(text, "[^�]", ""))
    written = F.regexp_count(field, F.lit("(?i)%EF%BF%BD|�"))
    return F.when(~F.contains(field, F.lit("%")), field).when(marks == written, text).otherwise(field)
