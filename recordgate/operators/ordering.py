"""Running aggregates over a global order without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves the whole table into
one task.  Here the table is range-partitioned on the order column; each
range computes its running value locally, and a small table of per-range
maxima (one row per range) supplies the carry from the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordgate.session import checkpointed


def _ranges(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def prefix_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, ranges: int | None = None
) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over all rows with a smaller ``order_col``.

    ``order_col`` must be unique.  Null when no row precedes.
    """
    n = ranges or _ranges(df)
    # Range bounds come from sampling, so the assignment is materialised once
    # (reliable checkpoint) and both the per-range maxima and the local
    # running values read the same assignment.
    ranged = checkpointed(df.repartitionByRange(n, order_col).withColumn("_range", F.spark_partition_id()))
    per_range = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    # One row per range: the carry is the maximum over all earlier ranges.
    carry = per_range.select(
        "_range",
        F.max("_range_max").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    local = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_local", F.max(value_col).over(local))
    joined = within.join(F.broadcast(carry), "_range", "left")
    return joined.withColumn(out_col, F.greatest("_carry", "_local")).drop("_range", "_carry", "_local")


def global_row_number(df: DataFrame, order_col: str, out_col: str = "row_no", ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: 1-based position of each row in ``order_col`` order.

    ``order_col`` must be unique.  Each range numbers its rows locally; the
    count of rows in all earlier ranges is added from a one-row-per-range table.
    """
    n = ranges or _ranges(df)
    ranged = checkpointed(df.repartitionByRange(n, order_col).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    carry = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    local = Window.partitionBy("_range").orderBy(order_col)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    joined = numbered.join(F.broadcast(carry), "_range", "left")
    return joined.withColumn(out_col, (F.col("_before") + F.col("_local")).cast("bigint")).drop("_range", "_before", "_local")


def row_number_in_group(
    df: DataFrame, group_cols: list[str], order_cols: list[str], out_col: str = "position", ranges: int | None = None
) -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its group, in ``order_cols`` order.

    ``(group, order...)`` must be unique.  A large group spreads over several
    ranges; a range adds the rows that its first group has in earlier ranges.
    """
    n = ranges or _ranges(df)
    ranged = checkpointed(df.repartitionByRange(n, *group_cols, *order_cols).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range", *group_cols).agg(F.count(F.lit(1)).alias("_size"))
    # At most one group per range continues from earlier ranges.
    carry = sizes.withColumn("_before", F.sum("_size").over(earlier)).where(F.col("_before").isNotNull()).drop("_size")
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range", *group_cols).orderBy(*order_cols)))
    joined = numbered.join(F.broadcast(carry), ["_range", *group_cols], "left")
    position = F.coalesce("_before", F.lit(0)) + F.col("_local")
    return joined.withColumn(out_col, position.cast("bigint")).drop("_range", "_before", "_local")


def previous_in_group(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    value_col: str,
    out_col: str = "previous",
    first_col: str = "is_first",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out_col`` (the previous row's ``value_col`` within its group, in
    ``order_cols`` order) and ``first_col`` (true for a group's first row).

    Rows are range-partitioned on ``(group, order...)``, so one large group
    spreads over several ranges instead of one task; a row that starts a
    range takes its predecessor from the last row of the range before, when
    that row belongs to the same group.  ``(group, order...)`` must be unique.
    """
    n = ranges or _ranges(df)
    keys = [group_col, *order_cols]
    ranged = checkpointed(df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()))
    last = ranged.groupBy("_range").agg(
        F.max_by(F.struct(F.col(group_col).alias("_g"), F.col(value_col).alias("_v")), F.struct(*keys)).alias("_last")
    )
    carry = last.select(
        "_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carry")
    )
    local = Window.partitionBy("_range", group_col).orderBy(*order_cols)
    numbered = ranged.withColumn("_local_prev", F.lag(value_col).over(local)).withColumn(
        "_local_n", F.row_number().over(local)
    )
    joined = numbered.join(F.broadcast(carry), "_range", "left")
    continues = (F.col("_local_n") == 1) & F.col("_carry").isNotNull() & (F.col("_carry._g") == F.col(group_col))
    return (
        joined.withColumn(out_col, F.when(continues, F.col("_carry._v")).otherwise(F.col("_local_prev")))
        .withColumn(first_col, (F.col("_local_n") == 1) & ~F.coalesce(continues, F.lit(False)))
        .drop("_range", "_local_prev", "_local_n", "_carry")
    )


def last_value_in_group(
    df: DataFrame, group_col: str, order_cols: list[str], value_col: str, out_col: str, ranges: int | None = None
) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` at or before each row
    within its group, in ``order_cols`` order (``(group, order...)`` unique).

    Each range fills forward locally; a group continuing from earlier ranges
    takes the carry from a one-row-per-range table, so a group holding most
    rows is still filled by many tasks.
    """
    n = ranges or _ranges(df)
    keys = [group_col, *order_cols]
    ranged = checkpointed(df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()))
    last_group = ranged.groupBy("_range").agg(F.max_by(F.col(group_col), F.struct(*keys)).alias("_g"))
    last_value = (
        ranged.where(F.col(value_col).isNotNull())
        .groupBy("_range")
        .agg(F.max_by(F.struct(F.col(group_col).alias("_vg"), F.col(value_col).alias("_v")), F.struct(*keys)).alias("_lv"))
    )
    summary = last_group.join(last_value, "_range", "left").select(
        "_range", "_g", F.when(F.col("_lv._vg") == F.col("_g"), F.col("_lv._v")).alias("_s")
    )
    running = Window.partitionBy("_g").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    carry = summary.select(
        (F.col("_range") + 1).alias("_range"),
        F.col("_g").alias("_cg"),
        F.last("_s", ignorenulls=True).over(running).alias("_cv"),
    )
    local = Window.partitionBy("_range", group_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    filled = ranged.withColumn("_local", F.last(value_col, ignorenulls=True).over(local))
    joined = filled.join(F.broadcast(carry), "_range", "left")
    value = F.coalesce(F.col("_local"), F.when(F.col("_cg") == F.col(group_col), F.col("_cv")))
    return joined.withColumn(out_col, value).drop("_range", "_local", "_cg", "_cv")


def sessions(
    events: DataFrame, group_col: str, time_col: str, tiebreak_col: str, gap_minutes: int, ranges: int | None = None
) -> DataFrame:
    """(group, session_start, session_end, events): events split where the gap
    to the previous event of the group is ``gap_minutes`` or more; the end is
    the last event plus the gap.  No group is gathered into one task."""
    with_prev = previous_in_group(events, group_col, [time_col, tiebreak_col], time_col, "_prev_t", "_first", ranges)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes), F.lit(0))
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev_t").isNull() | (F.col(time_col) >= F.col("_prev_t") + gap), F.col(time_col))
    )
    filled = last_value_in_group(starts, group_col, [time_col, tiebreak_col], "_start", "session_start", ranges)
    return filled.groupBy(group_col, "session_start").agg(
        (F.max(time_col) + gap).alias("session_end"), F.count(F.lit(1)).alias("events")
    )
