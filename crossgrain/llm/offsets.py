"""Distributed running totals that avoid processing an entire group in a single task."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.functions.names import unique_column_name
from crossgrain.operators.lookup import Lookup
from crossgrain.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 4


def with_offset(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_key: Column,
    sort_hash: Column,
    tiebreaker: Column,
    narrow_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over preceding rows with the same ``group_key``.

    Rows are ordered by the 64-bit ``sort_hash``, then by ``tiebreaker``. The high bits of the hash
    split each group into even range buckets without sampling. A window runs within each bucket, and
    only the bucket totals are combined. The number of buckets does not affect the result.

    Args:
        narrow_df: the same rows with fewer columns, if they are cheaper to read than ``df``.
    """
    bucket_bits = math.ceil(
        math.log2(_RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
    )
    group_col, bucket_col, base_col = (
        unique_column_name(df, prefix) for prefix in ("owner", "stretch", "base")
    )
    keys = {group_col: group_key, bucket_col: F.shiftright(sort_hash, 64 - bucket_bits)}

    grouped = (df if narrow_df is None else narrow_df).withColumns(keys).groupBy(*keys)
    group_window = Window.partitionBy(group_col).orderBy(bucket_col)
    bucket_offsets = grouped.agg(F.sum(amount).alias(base_col))
    bucket_offsets = bucket_offsets.withColumn(
        base_col, F.sum(base_col).over(group_window) - F.col(base_col)
    )

    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_hash, tiebreaker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = Lookup(bucket_offsets, list(keys)).attach(
        df.withColumns(keys), skewed=False
    )
    offset = F.col(base_col) + F.sum(amount).over(bucket_window) - amount
    return joined.withColumn(output_col, offset).drop(*keys, base_col)
