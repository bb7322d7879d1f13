"""Tests for the column expressions and transformations shared by the corpus operators."""

import bisect
import random
import zlib
from itertools import accumulate

from pyspark.sql import functions as F

from crossgrain.llm.columns import held_out, permute_index, range_index, row_digest
from crossgrain.llm.components import connected_components
from crossgrain.llm.offsets import with_offset


def test_permutations_are_bijections_of_any_length_and_differ_by_key(spark):
    cases_df = spark.range(2).selectExpr(
        "id AS key", "explode(array(1, 2, 3, 7, 64, 1000)) AS length"
    )
    indexes_df = cases_df.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    permutations = {}
    permuted_index = permute_index(F.col("index"), F.col("length"), F.col("key"))
    for row in indexes_df.withColumn("to", permuted_index).collect():
        permutations.setdefault((row.key, row.length), []).append(row.to)
    assert all(
        sorted(order) == list(range(length))
        for (_, length), order in permutations.items()
    )
    assert (
        sum(
            a == b
            for a, b in zip(permutations[0, 1000], permutations[1, 1000], strict=True)
        )
        < 10
    )
    assert 400 < sum(permutations[0, 1000][:100]) / 100 < 600


def test_range_index_and_holdout_split_match_python_reference(spark):
    bounds_cases = [[], [5], [0, 3, 4, 9], [1, 2, 4, 8, 10, 11, 12]]
    index_columns = (
        range_index(F.col("id"), bounds, "bigint") for bounds in bounds_cases
    )
    keys_df = spark.range(-1, 14)
    for key, is_held_out, *indexes in keys_df.select(
        "id", held_out(keys_df.id), *index_columns
    ).collect():
        assert indexes == [bisect.bisect_left(bounds, key) for bounds in bounds_cases]
        assert is_held_out == (zlib.crc32(str(key).encode()) % 3 == 1)


def test_row_digest_distinguishes_null_positions_and_empty_strings(spark):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), ('a', ''), ('', 'a'), (NULL, NULL)"
    )
    assert len(set(df.select(row_digest("col1", "col2")).collect())) == 5


def test_offsets_are_running_totals_and_skewed_group_spans_partitions(
    spark, configure, no_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = ["id % 7 AS n", "int(id % 50 = 0) AS g", "xxhash64(id) AS lot"]
    df = spark.range(4000).selectExpr(*columns)
    result = with_offset(df, "offset", *map(F.col, ("n", "g", "lot", "lot")))
    result = result.withColumn("task", F.spark_partition_id()).collect()
    result.sort(key=lambda row: row.lot)
    for group in (0, 1):
        group_rows = [row for row in result if row.g == group]
        assert [row.offset + row.n for row in group_rows] == list(
            accumulate(row.n for row in group_rows)
        )
    assert len({row.task for row in result if row.g == 0}) > 4


def test_connected_components_handles_long_chain_and_star_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "4")
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(100, 400)),
        (7, 7),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 400), 500]
    ]
    assert sorted(map(tuple, components_df.collect())) == expected
