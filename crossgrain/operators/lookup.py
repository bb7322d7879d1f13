"""Joins between a large, skewed fact table and a lookup table of unknown size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType

from crossgrain.functions.names import named
from crossgrain.operators.salting import HotKeys
from crossgrain.session import (
    get_core_count,
    get_shuffle_partitions,
    estimate_task_count,
)
from crossgrain.sources.scratch import checkpoint, measure

BROADCAST_SETTING = "spark.crossgrain.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Maximum number of ids to inline in an IN filter.
FILTER_IDS = 256

_WORD_BYTES = 8


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum table size, in bytes, for a broadcast join."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class Lookup:
    """A lookup table with one or a few rows per key, to be joined to a fact table.

    The join strategy depends on the table's known or measured size:

    * A few ids become an IN filter, which lets a Parquet scan skip row groups and pages.
    * A table within ``spark.crossgrain.broadcastBytes`` is broadcast.
    * A larger table uses a sort-merge join with hot keys salted. The partition count is raised
      above the session's shuffle partitions if the fact table is too large for them.

    Args:
        table: the lookup table, with scalar, string or numeric array columns.
        on: the join key columns.
        max_rows: a guaranteed upper bound on the row count, such as the k of a top-k list. If it
            proves the table can be broadcast, the table stays lazy; otherwise it is checkpointed
            and measured.
        stored: whether the table is cheap to re-read, so it can be measured without a checkpoint.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        max_rows: int | None = None,
        stored: bool = False,
    ):
        self.on = list(on)
        limit = get_broadcast_limit(table.sparkSession)
        fixed_bytes = _WORD_BYTES * (len(table.columns) + 1)
        variable_sizes = _variable_column_sizes(table)
        if (
            max_rows is not None
            and not variable_sizes
            and max_rows * fixed_bytes <= limit
        ):
            self.table = table
            self.max_rows = max_rows
            self.is_small = True
        else:
            self.table = table if stored else checkpoint(table)
            row_bytes = sum(variable_sizes, F.lit(fixed_bytes))
            stats = measure(self.table, rows=F.count("*"), bytes=F.sum(row_bytes))
            self.max_rows = stats.rows
            self.is_small = (stats.bytes or 0) <= limit

    @cached_property
    def few_ids(self) -> list[int] | None:
        """The ids of a small table with one integer key and up to ``FILTER_IDS`` rows, or None."""
        key_type, *other_types = (self.table.schema[name].dataType for name in self.on)
        if other_types or not isinstance(key_type, IntegralType):
            return None
        if not self.is_small or self.max_rows > FILTER_IDS:
            return None
        return sorted({row[0] for row in self.table.select(self.on).collect()} - {None})

    def attach(
        self,
        facts: DataFrame,
        how: str = "inner",
        skewed: bool = True,
        stats_source: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` to the table; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

        Pass ``skewed=False`` to skip hot key detection when ``facts`` has few rows per key.
        Detection scans ``stats_source`` if given: a cheaper DataFrame with the same keys, such as
        the facts before an upstream join.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.table), self.on, how)
        if not skewed:
            return facts.join(self.table.hint("merge"), self.on, how)
        hot_keys = HotKeys(facts if stats_source is None else stats_source, self.on)
        spark, sides = facts.sparkSession, (
            hot_keys.scatter(facts),
            hot_keys.replicate(self.table),
        )
        num_tasks = estimate_task_count(spark, hot_keys.total_rows)
        if num_tasks > max(get_core_count(spark), get_shuffle_partitions(spark)):
            sides = (
                side.repartition(num_tasks, *map(named, hot_keys.join_keys))
                for side in sides
            )
        salted, replicated = sides
        return salted.join(replicated.hint("merge"), hot_keys.join_keys, how).drop(
            hot_keys.salt
        )

    def matching(self, facts: DataFrame, skewed: bool = True) -> DataFrame:
        """Return the fact rows whose key is in the table (semi join)."""
        if self.few_ids is not None:
            return facts.filter(F.col(self.on[0]).isin(self.few_ids))
        return self.attach(facts, "semi", skewed).select(facts.columns)

    def missing(self, facts: DataFrame, skewed: bool = True) -> DataFrame:
        """Return the fact rows whose key is not in the table (anti join)."""
        if self.few_ids is not None:
            key = F.col(self.on[0])
            return facts.filter(key.isNull() | ~key.isin(self.few_ids))
        return self.attach(facts, "anti", skewed).select(facts.columns)

    def narrow(self, facts: DataFrame) -> DataFrame:
        """Pre-filter ``facts`` to matching keys, or return it unchanged if that needs a shuffle.

        Use this before aggregating by key, after which the full join is cheaper.
        """
        return self.matching(facts) if self.is_small else facts


def _variable_column_sizes(table: DataFrame) -> list[Column]:
    sizes = []
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            sizes.append(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            sizes.append((F.array_size(field.name) + 2) * _WORD_BYTES)
    return [F.coalesce(size.cast("bigint"), F.lit(0)) for size in sizes]
