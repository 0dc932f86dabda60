"""Tests that every query runs on empty input tables."""

import pytest

from flatledger.catalog import discover_queries
from flatledger.schemas import INPUT_SCHEMAS
from tests.support import rows, write_table

# Queries that still return summary rows when the input is empty.
EXPECTED_ROW_COUNTS = {"batch_profile": 12, "hedonic_price_model": 3, "table_count": 1}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_SCHEMAS:
        write_table(folder, table_name, [])
    return str(folder)


@pytest.mark.parametrize("name", discover_queries())
def test_query_on_empty_tables(spark, empty_dir, name):
    assert len(
        rows(discover_queries()[name](spark, empty_dir))
    ) == EXPECTED_ROW_COUNTS.get(name, 0)
