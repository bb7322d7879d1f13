"""Tests for k-d tree sharding, where each leaf is a shard."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crossgrain.llm.sharding import assign_shards
from tests.helpers import get_physical_plan, collect_sorted
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

HOT_KEY_TEXT = generate_text(30, "hot")
ROWS = [
    *(
        (n, generate_text(random.Random(n // 2).randint(1, 60), n // 2))
        for n in range(2000)
    ),
    *((n, HOT_KEY_TEXT) for n in range(2000, 3000)),
]


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


@pytest.fixture(scope="module")
def placed(spark):
    sharded_df = assign_shards(documents(spark, ROWS), shards=7)
    assert "Python" not in get_physical_plan(sharded_df)
    return sharded_df.collect()


def test_shard_sizes_are_balanced_and_only_hot_key_is_split(placed):
    shard_bytes = {
        shard: sum(row.size for row in rows)
        for shard, rows in group_by_shard(placed).items()
    }
    total_bytes = sum(len(text.encode()) + 1 for _, text in ROWS)
    assert (
        sorted(shard_bytes) == list(range(7))
        and sum(shard_bytes.values()) == total_bytes
    )
    assert list(shard_bytes.values()) == pytest.approx([total_bytes / 7] * 7, rel=0.04)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in placed}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        HOT_KEY_TEXT
    ]


def test_shard_assignment_is_independent_of_physical_plan(
    spark, placed, configure, no_broadcast
):
    configure("spark.sql.shuffle.partitions", "3")
    rerun_df = assign_shards(documents(spark, ROWS[::-1]).repartition(5), shards=7)
    assert sorted(rerun_df.collect()) == sorted(placed)


def test_kd_tree_splits_along_widest_dimension(spark):
    grid_df = documents(spark, [(n, f"{n:03d}") for n in range(400)])
    x = F.col("doc_id") % 20
    y = F.floor(F.col("doc_id") / 20) * 1000
    shards = group_by_shard(
        assign_shards(grid_df, target_bytes=400, dimensions=[x, y, "lang"]).collect()
    )
    quadrants = {
        shard: {(row.doc_id % 20 // 10, row.doc_id // 200) for row in rows}
        for shard, rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_assigns_every_edge_case_row_to_a_shard(spark):
    dimension_with_nans = F.when(F.col("doc_id") > 9002, F.col("doc_id")).otherwise(
        float("nan")
    )
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = assign_shards(
        df, shards=4, dimensions=["source", dimension_with_nans]
    ).collect()
    expected = Counter(
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected
    assert set(group_by_shard(rows)) <= set(range(4))
    assert_conflicting_columns_preserved(rows, replaced=["size"])


def test_sharding_computes_text_metadata_at_most_once(spark, tmp_path):
    documents(spark, ROWS[:20]).write.parquet(str(tmp_path / "texts"))
    parquet_df = spark.read.parquet(str(tmp_path / "texts"))
    assert (
        get_physical_plan(assign_shards(parquet_df, shards=2)).count("replace(text")
        == 1
    )
    assert "text#" not in get_physical_plan(
        assign_shards(parquet_df, shards=2, keep_text=False)
    )


def test_dropping_text_preserves_assignments_for_edge_case_rows(spark):
    df = documents(spark, make_edge_case_rows())
    expected_df = assign_shards(df, shards=2).drop("text")
    actual_df = assign_shards(df, shards=2, keep_text=False)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert (
        assign_shards(documents(spark, []), shards=2, keep_text=False).collect() == []
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    empty_df = documents(spark, [])
    assert assign_shards(empty_df, shards=4).collect() == []
    for kwargs in ({}, {"shards": 0}, {"shards": 2, "target_bytes": 9}):
        with pytest.raises(ValueError):
            assign_shards(empty_df, **kwargs)
