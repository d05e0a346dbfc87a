"""Counting and ranking operators.

* ``count_by`` - counts per key; Spark combines counts on the map side before
  the shuffle, so a hot key costs one row per map task, not one per record.
* ``top_n_per_group`` - ``row_number`` within each group, cut at N.  The
  filter sits directly on the window output, so Spark plans a
  ``WindowGroupLimit`` that keeps at most N rows per group before the shuffle.
* ``top_k`` - global top-k: a per-partition top-k merged in one task
  (``TakeOrderedAndProject``), numbered afterwards.
* ``with_positions`` - 1-based positions over a whole, arbitrarily large
  ordered frame without funnelling it through one task: a range-partitioned
  sort, per-partition row numbers from ``monotonically_increasing_id`` and a
  broadcast table of per-partition offsets (one row per partition).
* ``ordered_list_per_group`` - one row per group holding its members as an
  ordered array.

Every ordering passed in should end with a unique key so results never
depend on shuffle order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenlog.session import durable

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """One row per distinct key with the number of rows as a BIGINT."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, pos: str = "pos"
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` and number them."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(pos, F.row_number().over(w))
    return ranked.where(F.col(pos) <= F.lit(n)).withColumn(pos, F.col(pos).cast("long"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k and returned in order."""
    head = df.orderBy(*order).limit(k)
    # at most k rows reach this window, so one partition is the right size
    numbered = head.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.orderBy(pos)


def with_positions(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Number every row 1..n under ``order`` and return the rows in that order.

    The sorted frame is checkpointed once so that row numbers and partition
    offsets are computed from the same materialised order, and a lost
    executor cannot make a recomputed sort disagree with the offsets.  Rows
    that tie on every key of ``order`` come out in an arbitrary order.
    """
    # rows equal in every sort key are interchangeable; a unique last key lets
    # the range partitioner split a large run of them across tasks
    spread = F.monotonically_increasing_id()
    ordered = df.withColumn("_tie", spread).orderBy(*order, F.col("_tie")).drop("_tie")
    tagged = durable(ordered.withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: bounded by the partition count, safe to broadcast
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    out_cols = [c for c in df.columns] + [(F.col("_offset") + local + F.lit(1)).alias(pos)]
    return joined.select(*out_cols).sortWithinPartitions(pos)


def with_group_positions(df: DataFrame, group: str, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Number the rows of each group 1..n under ``order``, however large a group is.

    Positions over the whole frame, sorted by group first, less those before the group.
    """
    placed = with_positions(df, [F.col(group), *order], pos)
    first = placed.groupBy(F.col(group).alias("_group")).agg((F.min(pos) - 1).alias("_before"))
    joined = placed.join(first, F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn(pos, F.col(pos) - F.col("_before")).select(*df.columns, pos)


def in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows sorted once across partitions and checkpointed, for ``running_sums`` and ``previous_value``.

    ``_part`` numbers the sorted partitions and ``_rid`` all rows; rows may be
    left out afterwards.
    """
    spread = F.monotonically_increasing_id()
    ordered = df.withColumn("_tie", spread).orderBy(*order, F.col("_tie")).drop("_tie")
    tagged = durable(ordered.withColumn("_rid", F.monotonically_increasing_id()))
    return tagged.withColumn("_part", F.shiftright(F.col("_rid"), _LOCAL_BITS))


def running_sums(rows: DataFrame, sums: Mapping[str, str]) -> DataFrame:
    """Add the running sum (inclusive) of each value column of ``sums`` under its key to rows that are ``in_order``.

    Values are summed within each partition, and the totals of all earlier
    partitions added from a broadcast table with one row per partition.
    """
    so_far = Window.partitionBy("_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.groupBy("_part").agg(*(F.sum(value).alias(f"_total_{out}") for out, value in sums.items()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: bounded by the partition count, safe to broadcast
    offsets = totals.select(F.col("_part").alias("_p"), *(F.coalesce(F.sum(f"_total_{out}").over(before), F.lit(0)).alias(f"_offset_{out}") for out in sums))
    summed = rows.select("*", *(F.sum(value).over(so_far).alias(f"_local_{out}") for out, value in sums.items()))
    joined = summed.join(F.broadcast(offsets), F.col("_part") == F.col("_p"))
    return joined.select(*rows.columns, *((F.col(f"_offset_{out}") + F.col(f"_local_{out}")).alias(out) for out in sums))


def with_running_sum(df: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """Add the running sum of ``value`` in ``order`` (inclusive) to every row."""
    return running_sums(in_order(df, order), {out: value}).select(*df.columns, out)


def previous_value(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``value`` of the row before (null for the first row) to all rows that are ``in_order``.

    Inside a partition the previous row is a ``lag``, and the first row of a
    partition takes the last value of the nearest earlier non-empty partition
    from a broadcast table with one row per partition.
    """
    inside = F.lag(value).over(Window.partitionBy("_part").orderBy("_rid"))
    lasts = rows.groupBy("_part").agg(F.max_by(value, "_rid").alias("_last"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: the last value of the nearest earlier partition
    carry = lasts.select(F.col("_part").alias("_p"), F.last("_last").over(before).alias("_carry"))
    first_in_part = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)) == F.lit(0)
    joined = rows.withColumn("_inside", inside).join(F.broadcast(carry), F.col("_part") == F.col("_p"))
    return joined.select(*rows.columns, F.when(first_in_part, F.col("_carry")).otherwise(F.col("_inside")).alias(out))


def with_previous(df: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """Add ``value`` of the previous row in ``order`` (null for the first row)."""
    return previous_value(in_order(df, order), value, out).select(*df.columns, out)


def ordered_list_per_group(
    df: DataFrame, group: str, sort_fields: Sequence[Column], value_fields: Sequence[str], out: str
) -> DataFrame:
    """One row per ``group`` with an array of ``value_fields`` structs.

    ``sort_fields`` are leading struct fields that only drive the order
    (ascending); they are removed from the final elements.
    """
    keyed = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(sort_fields)], *[F.col(v) for v in value_fields])
    gathered = df.groupBy(group).agg(F.sort_array(F.collect_list(keyed)).alias("_items"))
    trimmed = F.transform("_items", lambda e: F.struct(*[e[v].alias(v) for v in value_fields]))
    return gathered.select(F.col(group), trimmed.alias(out))
