"""Test every exact query against its reference SQL on sample, edge-case and empty tables."""

import pytest

from crossgrain.queries import QUERIES
from tests.helpers import (
    NO_BROADCAST,
    Scenario,
    assert_same_rows,
    run_sql,
    get_sample_folder,
    get_reference_sql,
    write_data_folder,
)
from tests.odd_data import make_edge_case_tables

EXACT_QUERIES = [name for name in QUERIES if get_reference_sql(name)]
INEXACT_QUERIES = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    edge_case_folder = write_data_folder(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )
    return {
        "sample": Scenario(get_sample_folder("sf0.01")),
        # The edge-case data also exercises the code paths for tables too large to broadcast.
        "odd": Scenario(edge_case_folder, NO_BROADCAST),
        "empty": Scenario(write_data_folder(tmp_path_factory.mktemp("empty"))),
    }


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_result_matches_reference_sql(outcomes, folders, data, name):
    expected_columns, expected_rows = run_sql(
        folders[data].path, get_reference_sql(name)
    )
    columns, rows = outcomes[data, name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", INEXACT_QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_inexact_queries_return_no_rows_for_empty_tables(outcomes, data, name):
    _, rows = outcomes[data, name].result()
    assert rows == []
