"""Key salting for skewed joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, NumericType, StringType

from crossgrain.functions.names import named, unique_column_name
from crossgrain.session import get_shuffle_partitions
from crossgrain.sources.scratch import checkpoint, measure

_SLOTS_PER_PARTITION = 32
_PIECES_PER_PARTITION = 4
# Column types hashed to compute a row's salt. Some other types, such as maps, cannot be hashed.
_SALTING_TYPES = (NumericType, StringType, BinaryType, DateType)


def salted_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a table with few rows per key, salting hot keys to spread them across tasks.

    AQE skew handling is not enough. It detects skew by compressed size, which is small for
    duplicate rows, and it skips a join whose partitioning the next operator can reuse.
    """
    return HotKeys(facts, on).join(facts, table, how)


class HotKeys:
    """Detects the keys of ``facts`` that would overload a task, and how many salts each needs.

    Rows are counted per hash bucket of their key, so detection shuffles only a few counters
    regardless of key cardinality. Each bucket is split into chunks of at most a quarter of the
    average partition size. Fewer than four buckets per shuffle partition can therefore be hot, so
    the list of hot buckets is always small enough to broadcast. ``partitions`` defaults to the
    session's shuffle partition count.

    Attributes:
        salt: the column that ``scatter`` and ``replicate`` add, if any key is hot.
        join_keys: the columns on which to join their results.
    """

    def __init__(
        self, facts: DataFrame, on: Sequence[str], partitions: int | None = None
    ):
        partitions = partitions or get_shuffle_partitions(facts.sparkSession)
        # Equal numbers of different types hash differently, so cast both sides to the facts' types.
        keys = (F.col(name).try_cast(facts.schema[name].dataType) for name in on)
        self._slot_of_key = F.pmod(
            F.xxhash64(*keys), F.lit(_SLOTS_PER_PARTITION * partitions)
        )
        self.salt, self._slot, self._pieces = (
            unique_column_name(facts, base_name)
            for base_name in ("salt", "slot", "pieces")
        )

        by_bucket = facts.groupBy(self._slot_of_key.alias(self._slot))
        bucket_counts = checkpoint(by_bucket.agg(F.count("*").alias("rows")))
        stats = measure(bucket_counts, total=F.sum("rows"), heaviest=F.max("rows"))
        self.total_rows = stats.total or 0
        rows_per_salt = max(1, self.total_rows // (_PIECES_PER_PARTITION * partitions))
        num_salts = F.ceil(F.col("rows") / rows_per_salt).cast("int")
        self._hot = bucket_counts.filter(num_salts > 1).select(
            self._slot, num_salts.alias(self._pieces)
        )
        self._any = (stats.heaviest or 0) > rows_per_salt
        self.join_keys = [*on, self.salt] if self._any else list(on)

    def join(self, facts: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts, or a subset; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``."""
        return (
            self.scatter(facts)
            .join(self.replicate(table), self.join_keys, how)
            .drop(self.salt)
        )

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt depends on the row's values and partition id, not on row order. A retried task
        assigns the same salts, and duplicate rows from different partitions still spread out.
        """
        if not self._any:
            return facts
        hashable_cols = (
            field.name
            for field in facts.schema
            if isinstance(field.dataType, _SALTING_TYPES)
        )
        row_hash = F.hash(*map(named, hashable_cols), F.spark_partition_id())
        return self._with_salt(facts, F.pmod(row_hash, self._pieces))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self._any:
            return table
        return self._with_salt(
            table, F.explode(F.sequence(F.lit(0), F.col(self._pieces) - 1))
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn(self._slot, self._slot_of_key)
            .join(F.broadcast(self._hot), self._slot, "left")
            .withColumn(self._pieces, F.coalesce(self._pieces, F.lit(1)))
            .withColumn(self.salt, salt)
            .drop(self._slot, self._pieces)
        )
