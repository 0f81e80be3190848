"""Ordered window functions over groups too large for one task.

`Window.partitionBy(g).orderBy(o)` sorts each group in a single task. When a group grows with
the data (every row of a month, every play of a listener), that task grows without bound. The
functions here give the same results in bounded tasks: rows are range-partitioned on
(group, order) into many slices of similar size and checkpointed, so a group's rows are
contiguous across consecutive slices. Each function runs the window inside slices and repairs
slice boundaries with a table of one row per (group, slice) pair, whose size is at most the
number of groups plus the number of slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root


def sliced(df: DataFrame, group: Sequence[str], order: Sequence[Column], slices: int | None = None) -> DataFrame:
    """Rows range-partitioned on (group, order) with their slice number in `_slice`.

    The result is checkpointed to the shared checkpoint folder, so every later step sees the
    same slices even when a task is re-run on another executor.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = (df.repartitionByRange(n, *[F.col(g) for g in group], *order)
           .withColumn("_slice", F.spark_partition_id()))
    return out.checkpoint(eager=True)


def grouped_row_number(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str = "row_number",
                       slices: int | None = None) -> DataFrame:
    """`row_number() OVER (PARTITION BY group ORDER BY order)` computed in bounded tasks.

    `order` must make rows unique within a group, so the numbering is deterministic, and
    group values must not be NULL.
    """
    s = sliced(df, group, order, slices)
    local = s.withColumn("_local", F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*order)))
    sizes = s.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (local.join(offsets, on=[*group, "_slice"], how="inner")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_slice", "_local", "_offset"))


def _sliced_lag(s: DataFrame, group: Sequence[str], order_cols: Sequence[Column], lag_col: str,
                out: str) -> DataFrame:
    """Previous row's `lag_col` within each group of sliced rows (keeps `_slice`)."""
    in_slice = Window.partitionBy("_slice", *group).orderBy(*order_cols)
    last_in_slice = (s.groupBy(*group, "_slice")
                     .agg(F.max_by(F.col(lag_col), F.struct(*order_cols)).alias("_last")))
    carry = (last_in_slice.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*group).orderBy("_slice")))
             .drop("_last"))
    first = F.row_number().over(in_slice) == 1
    return (s.join(carry, on=[*group, "_slice"], how="inner")
            .withColumn(out, F.when(first, F.col("_carry")).otherwise(F.lag(lag_col).over(in_slice)))
            .drop("_carry"))


def grouped_lag(df: DataFrame, group: Sequence[str], order: Sequence[str], lag_col: str, out: str,
                slices: int | None = None) -> DataFrame:
    """`lag(lag_col) OVER (PARTITION BY group ORDER BY order)` (ascending) in bounded tasks.

    Rows equal in (group, order) fall into one slice, so ties behave as in a plain window.
    Group values must not be NULL.
    """
    order_cols = [F.col(c) for c in order]
    return _sliced_lag(sliced(df, group, order_cols, slices), group, order_cols, lag_col, out).drop("_slice")


def grouped_lag_and_running_sum(df: DataFrame, group: Sequence[str], order: Sequence[str], lag_col: str,
                                flag: Column, lag_out: str, sum_out: str,
                                slices: int | None = None) -> DataFrame:
    """Previous row's `lag_col` and the running count of `flag` rows within each group.

    Equal to `lag(lag_col)` and `sum(int(flag)) ROWS UNBOUNDED PRECEDING` over
    `PARTITION BY group ORDER BY order` (ascending, unique within a group). `flag` may use
    `lag_out`, the previous value; it is evaluated once the lag is known across slices.
    Group values must not be NULL.
    """
    order_cols = [F.col(c) for c in order]
    in_slice = Window.partitionBy("_slice", *group).orderBy(*order_cols)
    with_lag = (_sliced_lag(sliced(df, group, order_cols, slices), group, order_cols, lag_col, lag_out)
                .withColumn("_flag", flag.cast("int"))
                .withColumn("_local", F.sum("_flag").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))))
    flags = with_lag.groupBy(*group, "_slice").agg(F.sum("_flag").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = flags.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (with_lag.join(offsets, on=[*group, "_slice"], how="inner")
            .withColumn(sum_out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_slice", "_flag", "_local", "_offset"))
