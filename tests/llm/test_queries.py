"""Tests for the corpus queries and pipeline, run on the sample tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from crossgrain.llm import queries, queries_sql
from crossgrain.llm.__main__ import main
from crossgrain.sources.scratch import stage
from tests.helpers import assert_same_rows, get_sample_folder
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

EXACT_QUERIES = ["near_duplicate_classes", "archived_pages", "benchmark_contamination"]
INEXACT_QUERIES = [
    "document_languages",
    "toxicity_scores",
    "pseudonymised_documents",
    "document_shards",
    "document_token_counts",
    "source_mix",
]


@pytest.fixture(scope="module")
def database(spark):
    """Yield a DuckDB connection with the sample tables and each query result registered by name."""
    data_dir = get_sample_folder("sf0.01")
    query_names = EXACT_QUERIES + INEXACT_QUERIES
    with duckdb.connect() as connection, ThreadPoolExecutor(4) as pool:
        for table in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        results = pool.map(
            lambda name: getattr(queries, name)(spark, data_dir).toArrow(), query_names
        )
        for name, result in zip(query_names, results, strict=True):
            connection.register(name, result)
        yield connection


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_exact_queries_match_reference_sql(database, name):
    actual = database.table(name)
    expected = database.sql(getattr(queries_sql, name.upper()))
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert_same_rows(actual.fetchall(), expected.fetchall())


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_inexact_queries_return_one_row_per_document(database, name):
    doc_ids = (
        database.sql(f"SELECT doc_id FROM {table}").fetchall()
        for table in (name, "documents")
    )
    assert_same_rows(*doc_ids)


def test_classifiers_meet_metric_thresholds_on_held_out_documents(database):
    (accuracy,) = database.sql(
        """SELECT avg((lang = lang_pred)::INT)
           FROM document_languages JOIN documents USING (doc_id) WHERE held_out"""
    ).fetchall()[0]
    precision, recall = database.sql(
        """SELECT sum(toxic * predicted) / sum(predicted), sum(toxic * predicted) / sum(toxic)
           FROM toxicity_scores JOIN labels USING (doc_id) WHERE held_out"""
    ).fetchall()[0]
    assert accuracy > 0.98 and precision > 0.9 and recall > 0.5


def test_cli_saves_query_result(spark, tmp_path):
    data_dir = get_sample_folder("sf0.001")
    output_path = str(tmp_path / "saved")
    main(["document_fingerprints", "--data-dir", data_dir, "--save", output_path])
    source_df = queries.read_table(spark, data_dir, "documents")
    assert spark.read.parquet(output_path).count() == source_df.count()


def test_each_pipeline_stage_takes_effect(spark):
    data_dir = get_sample_folder("sf0.001")
    sample_df = queries.read_table(spark, data_dir, "documents")
    docs_df = with_conflicting_columns(
        sample_df.unionByName(
            documents(spark, make_edge_case_rows()), allowMissingColumns=True
        )
    )
    snapshots = [docs_df.toArrow()]
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == snapshots[0].column_names
        docs_df = stage(apply_stage(spark, docs_df, data_dir))
        snapshots.append(docs_df.toArrow())
    raw, identified, deduplicated, decontaminated, mixed, sharded = (
        Counter(snapshot["doc_id"].to_pylist()) for snapshot in snapshots
    )

    def get_expected_ids(snapshot, sql, condition):
        with duckdb.connect() as connection:
            connection.from_arrow(snapshot).filter("doc_id < 9000").create_view(
                "documents"
            )
            connection.read_parquet(f"{data_dir}/benchmark.parquet").create_view(
                "benchmark"
            )
            return {row[0] for row in connection.sql(sql).filter(condition).fetchall()}

    duplicate_ids = get_expected_ids(
        snapshots[1], queries_sql.NEAR_DUPLICATE_CLASSES, "doc_id > component_id"
    )
    contaminated_ids = get_expected_ids(
        snapshots[2], queries_sql.BENCHMARK_CONTAMINATION, "contaminated"
    )
    assert {9000, 9001, 9002} <= set(raw - identified) <= {9000, 9001, 9002, 9004}
    assert duplicate_ids and identified - deduplicated == Counter(
        {*duplicate_ids, 9005}
    )
    assert contaminated_ids and set(deduplicated - decontaminated) == contaminated_ids
    assert (
        set(mixed) < set(decontaminated)
        and max(mixed.values()) > 1
        and sharded == mixed
    )
    assert_conflicting_columns_preserved(docs_df.collect(), replaced=["size"])
