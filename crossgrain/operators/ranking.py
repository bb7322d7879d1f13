"""Top-k selection and full ranking without loading an entire group into one task.

Every ``order`` must be a total order within each group, except for interchangeable rows.
The result is then independent of input partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.operators.lookup import Lookup
from crossgrain.session import get_shuffle_partitions
from crossgrain.sources.scratch import checkpoint

Order = Sequence[Column | str]

# Largest k for which Spark applies a window group limit to each partition before the shuffle.
GROUP_LIMIT = 1000
# Largest k for which Spark keeps a partition's top k rows in memory instead of sorting it.
GLOBAL_LIMIT = 10_000
# Maximum number of rows that one task may merge from the per-partition top-k results.
MERGE_LIMIT = 5_000_000


def top_k(df: DataFrame, k: int, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows, overall or per ``by`` group, with a 1-based ``position``."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    position = F.col("position")
    rows_to_merge = k * get_shuffle_partitions(df.sparkSession)
    if k > (GROUP_LIMIT if by else GLOBAL_LIMIT) or rows_to_merge > MERGE_LIMIT:
        top_rows = with_position(df, order, by).filter(position <= k)
        return top_rows.withColumn("position", position.cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    if by:
        return df.withColumn("position", row_number).filter(position <= k)
    return df.orderBy(*order).limit(k).withColumn("position", row_number)


def first_per_group(df: DataFrame, order: Order, by: Sequence[str]) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, 1, order, by).drop("position")


def with_position(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number, overall or per group, as ``position``.

    Rows are range-partitioned, sorted and assigned consecutive ids within each partition. The
    window runs only over the partition row counts. Checkpointing fixes the sampled range
    boundaries, so that the offsets stay consistent with the rows they are applied to.
    """
    sorted_df = checkpoint(
        df.orderBy(*by, *order).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    keys = [*by, "_range"]
    range_sizes = sorted_df.groupBy(keys).agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_position = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = range_sizes.select(
        *keys, (last_position - F.col("_last_id")).alias("_shift")
    )
    max_offset_rows = None if by else get_shuffle_partitions(df.sparkSession)
    with_offsets = Lookup(offsets, keys, max_offset_rows).attach(
        sorted_df, skewed=False
    )
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias("position")
    )


def sort_with_tiebreaker(df: DataFrame, order: Order) -> DataFrame:
    """Sort into balanced range partitions, even when many rows share a sort key.

    A plain sort puts tied rows in one partition, so ties are broken by source partition id.
    """
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.orderBy(*order, "_origin").drop("_origin")
