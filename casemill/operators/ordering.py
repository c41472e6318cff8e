"""Global row numbers, prefix sums and top-N per group, without a single-partition sort."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from casemill.runtime import checkpoint, row_index_in_partition


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers from ``start``. ``order_by`` must have no ties."""
    partitioned = _with_partition_offsets(
        _range_partition_and_sort(df, order_by), lit(1)
    )
    row_number = col("_offset") + col("_place") + start
    return partitioned.withColumn(output_col, row_number).drop(
        "_range", "_place", "_offset"
    )


def with_preceding_count(
    df: DataFrame, order_by: Sequence[Column | str], condition: Column, output_col: str
) -> DataFrame:
    """Add the count of preceding rows that match ``condition``. ``order_by`` must have no ties."""
    return with_preceding_sum(df, order_by, condition.cast("int"), output_col)


def with_preceding_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column ``value``, treating nulls as 0."""
    partitioned = _with_partition_offsets(
        _range_partition_and_sort(df, order_by), value
    )
    partition_window = Window.partitionBy("_range").orderBy("_place")
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sum = col("_offset") + zeroifnull(F.sum(value).over(preceding_window))
    return partitioned.withColumn(output_col, prefix_sum).drop(
        "_range", "_place", "_offset"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark limits each input partition to ``n`` rows per group before the shuffle, so no single task
    receives all the rows of a skewed group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into balanced range partitions and checkpoint so retries cannot change their bounds."""
    position_cols = {"_range": spark_partition_id(), "_place": row_index_in_partition()}
    return checkpoint(df.orderBy(*order_by).withColumns(position_cols))


def _with_partition_offsets(partitioned: DataFrame, value: Column) -> DataFrame:
    """Add the sum of ``value`` over preceding partitions. Collects one total per partition."""
    totals = (
        partitioned.groupBy("_range")
        .agg(zeroifnull(F.sum(value)).alias("size"))
        .toArrow()
    )
    ordered_totals = np.zeros(
        np.max(totals["_range"].to_numpy(), initial=0) + 1, np.int64
    )
    ordered_totals[totals["_range"].to_numpy()] = totals["size"]
    return partitioned.withColumn(
        "_offset", lit(np.cumsum(ordered_totals) - ordered_totals)[col("_range")]
    )
