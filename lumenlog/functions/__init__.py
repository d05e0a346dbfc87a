"""Column expressions used by every job.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation (or, for the IP fold, as an interpreted
higher-order function) without a Python worker.
"""

from lumenlog.functions.fields import field, last_field, split_fields
from lumenlog.functions.ip import ip_to_number
from lumenlog.functions.numbers import decimal_number, strict_int, strict_long, trimmed_int, trimmed_long
from lumenlog.functions.timeutil import compact_utc_timestamp, utc_day, utc_hour
from lumenlog.functions.urls import url_subject_teacher

__all__ = [
    "compact_utc_timestamp",
    "decimal_number",
    "field",
    "ip_to_number",
    "last_field",
    "split_fields",
    "strict_int",
    "strict_long",
    "trimmed_int",
    "trimmed_long",
    "url_subject_teacher",
    "utc_day",
    "utc_hour",
]
