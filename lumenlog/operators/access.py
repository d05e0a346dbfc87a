"""Access-log line parsing.

A line has six '|'-delimited fields: time (``yyyyMMddHHmmssSSS``, UTC), client
IP, host, path, agent and referer.  Lines are split like every other text
input (trailing empty fields dropped); an absent field is null.  A replayed
line repeats its ``seq_no``, so one row per distinct ``seq_no`` is kept for
counting.  Parsing happens before the de-duplication shuffle so only the
columns a job needs cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlog.functions.fields import field, split_fields
from lumenlog.functions.ip import ip_to_number
from lumenlog.functions.timeutil import compact_utc_timestamp

ACCESS_FIELDS = ["event_time", "ip", "ip_num", "host", "path", "agent", "referer"]


def parse_access(access_lines: DataFrame, *keep: str) -> DataFrame:
    """Typed fields of every line, plus ``n_fields`` and a reject ``reason``.

    ``reason`` is ``no_ip_field`` with fewer than two fields, ``bad_ip`` when
    the IP does not convert, else null.
    """
    # split once in its own projection; every field below reads the array
    split = access_lines.select("seq_no", *keep, split_fields(F.col("line"), "|").alias("_f"))
    f = F.col("_f")
    ip = field(f, 2)
    parsed = split.select(
        "seq_no",
        *keep,
        F.size(f).alias("n_fields"),
        compact_utc_timestamp(field(f, 1)).alias("event_time"),
        ip.alias("ip"),
        ip_to_number(ip).alias("ip_num"),
        field(f, 3).alias("host"),
        field(f, 4).alias("path"),
        field(f, 5).alias("agent"),
        field(f, 6).alias("referer"),
    )
    reason = F.when(F.col("n_fields") < 2, F.lit("no_ip_field")).when(F.col("ip_num").isNull(), F.lit("bad_ip"))
    return parsed.withColumn("reason", reason)


def distinct_lines(parsed: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct ``seq_no`` (copies are identical), keeping ``cols``."""
    return parsed.select("seq_no", *cols).dropDuplicates(["seq_no"])


def accepted_lines(access_lines: DataFrame, *cols: str) -> DataFrame:
    """Distinct lines whose IP converts, with ``seq_no``, ``ip_num`` and ``cols``."""
    raw = [c for c in cols if c in access_lines.columns and c not in ACCESS_FIELDS]
    wanted = ["ip_num"] + [c for c in cols if c != "ip_num"]
    # de-duplicate before filtering: a filter on parsed columns would be pushed
    # below the parsing projection and parse every line a second time
    unique = distinct_lines(parse_access(access_lines, *raw), *wanted, "reason")
    return unique.where(F.col("reason").isNull()).drop("reason")
