"""Test the generic operators against brute-force results, with and without hot keys."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossgrain.operators import peeling, sets, unseen
from crossgrain.operators.bipartite import BipartiteGraph
from crossgrain.operators.clustering import cluster
from crossgrain.operators.lookup import BROADCAST_SETTING, FILTER_IDS, Lookup
from crossgrain.operators.overlap import most_similar_sets
from crossgrain.operators.ranking import sort_with_tiebreaker, top_k, with_position
from crossgrain.operators.salting import HotKeys, salted_join
from crossgrain.operators.sets import relational_divide, exclude_top_k
from crossgrain.operators.unseen import top_k_unseen
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return 9,000 fact rows: a third are duplicates of one row, and a third share another key."""
    row_id, bucket = F.col("id"), F.col("id") % 3
    return spark.range(0, 9000, 1, 16).select(
        F.when(bucket < 2, -bucket).otherwise(row_id % 500).alias("key"),
        F.when(bucket == 0, 0).otherwise(row_id).alias("value"),
    )


@pytest.fixture
def labels(spark):
    return spark.range(-1, 300).select(
        F.col("id").alias("key"), F.hex("id").alias("label")
    )


@pytest.fixture
def scores(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaabc"), rng.randint(0, 9), row_id) for row_id in range(400)]
    return rows, spark.createDataFrame(rows, "team string, score int, id int")


def rank_rows(rows, by_team):
    """Yield each row with its rank by descending score, then ascending id."""
    ranks = Counter()
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        group = row[0] if by_team else None
        ranks[group] += 1
        yield (*row, ranks[group])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, labels, no_broadcast, how):
    joined_df = Lookup(labels, ["key"]).attach(skewed, how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(skewed.join(labels, "key", how))


def test_lookup_broadcasts_only_within_threshold(spark, configure):
    configure(BROADCAST_SETTING, "10000")
    keys_df = spark.range(100)
    assert Lookup(keys_df, ["id"]).is_small
    assert not Lookup(spark.range(1000), ["id"]).is_small
    for payload in (F.repeat(F.lit("x"), 200), F.array_repeat(F.lit(0.0), 20)):
        assert not Lookup(
            keys_df.withColumn("payload", payload), ["id"], max_rows=100
        ).is_small


def test_lookup_with_known_max_rows_triggers_no_action(spark):
    failing_df = spark.range(3).filter(F.raise_error("must stay lazy").isNull())
    assert Lookup(failing_df, ["id"], max_rows=3).is_small


def test_short_id_list_is_pushed_down_as_scan_filter(spark, tmp_path):
    rows = [(key,) for key in (None, -(2**63), 1, 2, 2, 3, 2**63 - 1)]
    spark.createDataFrame(rows, "key long").write.parquet(str(tmp_path / "facts"))
    facts_df = spark.read.parquet(str(tmp_path / "facts"))
    for ids in ([], [None, 2, 2, -(2**63), 99]):
        lookup_df = spark.createDataFrame([(key,) for key in ids], "key long")
        lookup = Lookup(lookup_df, ["key"], max_rows=5)
        assert collect_sorted(lookup.matching(facts_df)) == collect_sorted(
            facts_df.join(lookup_df, "key", "semi")
        )
        assert collect_sorted(lookup.missing(facts_df)) == collect_sorted(
            facts_df.join(lookup_df, "key", "anti")
        )
    assert "PushedFilters: [In(key" in get_physical_plan(lookup.matching(facts_df))


def test_lookup_collects_only_short_lists_of_integer_ids(spark):
    assert Lookup(spark.range(FILTER_IDS), ["id"]).few_ids == list(range(FILTER_IDS))
    assert Lookup(spark.range(FILTER_IDS + 1), ["id"]).few_ids is None
    assert (
        Lookup(spark.range(3).select(F.hex("id").alias("id")), ["id"]).few_ids is None
    )


def test_lookup_skips_prefilter_that_would_shuffle(skewed, labels, no_broadcast):
    assert Lookup(labels, ["key"]).narrow(skewed) is skewed


def test_salting_splits_hot_keys_and_duplicate_rows_into_small_buckets(skewed):
    hot_keys = HotKeys(skewed, ["key"])
    bucket_counts_df = hot_keys.scatter(skewed).groupBy(hot_keys.join_keys).count()
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 9000 / 8


def test_salts_do_not_depend_on_row_order(skewed):
    hot_keys = HotKeys(skewed, ["key"])
    reordered_df = skewed.sortWithinPartitions(F.desc("value"))
    assert collect_sorted(hot_keys.scatter(skewed)) == collect_sorted(
        hot_keys.scatter(reordered_df)
    )


def test_hot_keys_match_lookup_with_wider_key_type(skewed, labels, no_broadcast):
    facts_df = skewed.withColumn("key", F.col("key").cast("int"))
    lookup_df = labels.union(labels.withColumn("key", F.col("key") + 2**40))
    assert collect_sorted(
        Lookup(lookup_df, ["key"]).attach(facts_df)
    ) == collect_sorted(facts_df.join(lookup_df, "key"))


def test_salting_splits_hot_null_key(skewed):
    facts_df = skewed.withColumn("key", F.nullif("key", F.lit(-1)))
    hot_keys = HotKeys(facts_df, ["key"])
    bucket_counts_df = hot_keys.scatter(facts_df).groupBy(hot_keys.join_keys).count()
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 9000 / 8


def test_salting_preserves_columns_of_any_name_and_type(skewed, labels):
    extra_columns = [
        "1 AS _SALT",
        "2 AS _slot",
        "NULL AS _pieces",
        "'x' AS `a.b`",
        "map(1, 2) AS pairs",
    ]
    facts_df = skewed.selectExpr("*", *extra_columns)
    salted_df = salted_join(facts_df, labels, ["key"], "left")
    plain_df = facts_df.join(labels, "key", "left")
    assert salted_df.columns == plain_df.columns
    assert collect_sorted(salted_df.drop("pairs")) == collect_sorted(
        plain_df.drop("pairs")
    )


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert HotKeys(spark.range(1000), ["id"]).join_keys == ["id"]


@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("k", [1, 7, 2**31 - 1])
def test_top_k(scores, by, k):
    rows, df = scores
    top_df = top_k(df.repartition(7), k, [F.desc("score"), "id"], by)
    assert top_df.dtypes[-1] == ("position", "int")
    assert collect_sorted(top_df) == sorted(
        row for row in rank_rows(rows, by) if row[-1] <= k
    )


def test_top_k_rejects_k_below_one(scores):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(scores[1], 0, ["id"])


@pytest.mark.parametrize("by", [[], ["team"]])
def test_positions_are_consecutive_across_range_partitions(scores, configure, by):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows, df = scores
    ranked_df = with_position(df, [F.desc("score"), "id"], by)
    assert ranked_df.select(F.spark_partition_id()).distinct().count() == 8
    assert collect_sorted(ranked_df) == sorted(rank_rows(rows, by))


def test_sort_with_tiebreaker_spreads_duplicates_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        sort_with_tiebreaker(skewed, ["key", "value"])
        .select("*", F.spark_partition_id())
        .collect()
    )
    assert [row[:2] for row in rows] == collect_sorted(skewed)
    assert max(Counter(row[2] for row in rows).values()) < 9000 / 5


def test_top_k_unseen_skips_any_number_of_seen_items(spark, monkeypatch):
    monkeypatch.setattr(unseen, "_PAGE_PLACES", 16)
    rng = random.Random(5)
    rankings = {0: rng.sample(range(200), 200), 1: rng.sample(range(200), 4), 2: []}
    seen = {
        user: set(rng.sample(range(220), rng.randint(0, 220))) for user in range(30)
    }
    seen |= {
        30: set(rankings[0][:-2]),
        33: set(rankings[0]),
        36: set(),
        39: set(rankings[0][:64]),
    }
    ranked_rows = [
        (n, item, rank) for n in rankings for rank, item in enumerate(rankings[n], 1)
    ]
    unseen_df = top_k_unseen(
        spark.createDataFrame([(user, user % 3) for user in seen], "who int, list int"),
        spark.createDataFrame(ranked_rows, "list int, what int, place long"),
        spark.createDataFrame(
            [(u, item) for u in seen for item in seen[u]], "who int, what int"
        ),
        k=5,
        order=["place"],
        reader="who",
        item="what",
        by=["list"],
    )
    assert collect_sorted(unseen_df.select("who", "position", "what")) == [
        (user, rank, item)
        for user, items in sorted(seen.items())
        for rank, item in enumerate(
            [i for i in rankings[user % 3] if i not in items][:5], 1
        )
    ]


@pytest.mark.parametrize("flagged_items", [0, 32])
def test_relational_divide(spark, monkeypatch, flagged_items):
    monkeypatch.setattr(sets, "_FLAGGED_ITEMS", flagged_items)
    facts_df = spark.createDataFrame(
        [
            ("ann", 1, 2),
            ("ann", 2, 4),
            ("ann", 3, 9),
            ("bo", 1, 1),
            ("bo", 1, 2),
            ("cy", 3, 5),
        ],
        "who string, what int, stars int",
    )
    lists_df = spark.createDataFrame(
        [("x", 1), ("x", 2), ("y", 1)], "list string, what int"
    )
    list_x_df = lists_df.filter("list = 'x'")

    def divide_by(divisor_df, **options):
        return collect_sorted(
            relational_divide(facts_df, divisor_df, "who", "what", "stars", **options)
        )

    assert divide_by(list_x_df) == [("ann", 2, 3.0)]
    assert divide_by(list_x_df, count_repeats=True) == [("ann", 2, 3.0), ("bo", 2, 1.5)]
    assert divide_by(list_x_df.limit(0)) == []
    assert divide_by(lists_df, by=["list"]) == [
        ("x", "ann", 2, 3.0),
        ("y", "ann", 1, 2.0),
        ("y", "bo", 2, 1.5),
    ]


def test_exclude_top_k_flags_rows_tied_at_cutoff(spark):
    scores_df = spark.createDataFrame(
        [(1, 9), (2, 7), (3, 7), (4, 5)], "id int, score int"
    )
    top_df = top_k(scores_df, 2, [F.desc("score"), "id"])
    assert collect_sorted(exclude_top_k(scores_df, top_df, "id", "score")) == [
        (3, 7, True),
        (4, 5, False),
    ]


@pytest.mark.parametrize(
    ("tile_work", "min_common"), [(10**6, 2), (10**6, 1), (300, 2), (300, 3)]
)
def test_most_similar_sets_is_exact_with_skewed_members_and_items(
    spark, tile_work, min_common
):
    rng = random.Random(11)
    items = [2**40 * rng.choice([1, -1]) + offset for offset in range(60)]
    members = {item: set(rng.sample(range(150), rng.randint(1, 12))) for item in items}
    members[items[0]] |= set(range(1500))
    for item in items[:-8]:
        members[item] |= {-1, -2, -3}
    for item in items[::2]:
        members[item].add(2**62)

    neighbours = defaultdict(list)
    eligible_items = [item for item in items if len(members[item]) >= 4]
    for item, other in itertools.permutations(eligible_items, 2):
        overlap = len(members[item] & members[other])
        if overlap >= min_common:
            neighbours[item].append(
                (other, overlap, overlap / len(members[item] | members[other]))
            )
    expected = [
        (item, rank, *match)
        for item, matches in neighbours.items()
        for rank, match in enumerate(
            sorted(matches, key=lambda m: (-m[2], m[0]))[:3], 1
        )
    ]

    rows = [(item, member) for item in items for member in members[item]]
    memberships_df = spark.createDataFrame(rows, "item long, member long")
    result_df = most_similar_sets(memberships_df, 3, 4, min_common, tile_work)
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_graph_propagates_values_both_ways_and_unpersists_edges(
    spark, skewed, configure, limit
):
    configure(BROADCAST_SETTING, limit)
    edges_df = skewed.select("key", (F.col("value") % 7).alias("bin"))
    keys_df = edges_df.groupBy("key").agg(F.count("*").alias("weight"))
    bins_df = (
        edges_df.join(keys_df, "key").groupBy("bin").agg(F.sum("weight").alias("load"))
    )
    expected = collect_sorted(
        edges_df.join(bins_df, "bin").groupBy("key").agg(F.sum("load"))
    )

    with BipartiteGraph(edges_df, major="key", minor="bin") as graph:
        loads_df = (
            graph.from_major(keys_df).groupBy("bin").agg(F.sum("weight").alias("load"))
        )
        assert (
            collect_sorted(graph.from_minor(loads_df).groupBy("key").agg(F.sum("load")))
            == expected
        )
        assert "InMemoryTableScan" in get_physical_plan(graph.edges.select("key"))
    assert "InMemoryTableScan" not in get_physical_plan(graph.edges.select("key"))


def test_k_core_prunes_long_chain_in_few_passes(spark, monkeypatch):
    passes, original_stage = [], peeling.stage
    monkeypatch.setattr(
        peeling, "stage", lambda df: passes.append(df) or original_stage(df)
    )
    cycle = [(a, b) for a in (-1, -2) for b in (0, -1)]
    chain = [(n, n + step) for n in range(500) for step in (0, 1)]
    edges_df = spark.createDataFrame((cycle + chain) * 2, "a long, b long")
    assert collect_sorted(
        peeling.bipartite_k_core(edges_df, {"a": 2, "b": 2})
    ) == sorted(cycle * 2)
    assert len(passes) <= 3


def test_clusters_do_not_depend_on_partition_count(spark, configure):
    features = F.array(
        *(F.pmod(F.xxhash64("id", F.lit(axis)), F.lit(997)) / 997 for axis in range(3))
    )
    results = []
    for num_partitions in (2, 4, 16):
        configure("spark.sql.shuffle.partitions", num_partitions)
        clustered_df, centroids = cluster(
            spark.range(0, 12_000, 1, num_partitions), features, 5, iterations=3
        )
        results.append((collect_sorted(clustered_df), centroids))
    assert results[0] == results[1] == results[2]


def test_cluster_finds_separated_groups_regardless_of_partitioning(spark):
    points_df = spark.range(90).withColumn("group", F.col("id") % 3)
    features = F.array(F.col("group") * 10.0, F.col("id") / 100)
    clustered_df, centroids = cluster(points_df, features, 3)
    reclustered_df, _ = cluster(points_df.repartition(5), features, 3)
    assert sorted(round(x) for x, _ in centroids) == [0, 10, 20]
    assert clustered_df.select("group", "cluster").distinct().count() == 3
    assert collect_sorted(clustered_df) == collect_sorted(reclustered_df)
