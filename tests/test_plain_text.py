"""Queries on plain text files must match their reference SQL on the same text stored in tables."""

import gzip

import pytest

from tests.helpers import (
    Scenario,
    assert_same_rows,
    run_sql,
    get_reference_sql,
    write_data_folder,
    write_delivery,
    write_parquet,
)
from tests.odd_data import make_edge_case_tables

EDGE_CASE_TABLES = make_edge_case_tables(seed=9)
TEXT_QUERIES = [
    "contrarian_report_from_files",
    "contrarian_report_from_lines",
    "consolidate_rating_files",
    "load_rating_files",
    "load_rating_lines",
    "load_titles",
    "incremental_file_load",
    "rating_file_audit",
    "rating_file_rejects",
    "rating_file_repeats",
    "text_line_rejects",
    "reload_movie_ratings",
    "stream_rating_files",
]


@pytest.fixture(scope="module")
def packed(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("packed"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    def encode_lines(table_name):
        return "".join(
            f"{line}\r\n" for (line,) in EDGE_CASE_TABLES[table_name]
        ).encode()

    root = tmp_path_factory.mktemp("plain")
    write_parquet(root / "ratings.parquet", "ratings", EDGE_CASE_TABLES["ratings"])
    write_delivery(root / "rating_files", EDGE_CASE_TABLES["rating_files"])
    (root / "title_lines").write_bytes(encode_lines("title_lines"))
    (root / "rating_lines").mkdir()
    (root / "rating_lines" / "all.txt.gz").write_bytes(
        gzip.compress(encode_lines("rating_lines"))
    )
    return {"plain": Scenario(str(root))}


@pytest.mark.parametrize("name", TEXT_QUERIES)
@pytest.mark.parametrize("data", ["plain"])
def test_result_matches_reference_sql(outcomes, packed, data, name):
    expected_columns, expected_rows = run_sql(packed, get_reference_sql(name))
    columns, rows = outcomes[data, name].result()
    assert columns == expected_columns
    assert rows
    assert_same_rows(rows, expected_rows)
