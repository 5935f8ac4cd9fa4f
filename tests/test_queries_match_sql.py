"""Check that each query with a SQL equivalent matches the DuckDB result on the same tables."""

import pytest

from emberline.plans import (
    lenses_sql,
    logs_sql,
    movies_sql,
    plots_sql,
    purchases_sql,
    snippets_sql,
    texts_sql,
    views_sql,
    words_sql,
)
from emberline.plans.catalog import named_queries
from tests.support import assert_same_rows

MODULES = (
    words_sql,
    texts_sql,
    logs_sql,
    purchases_sql,
    lenses_sql,
    snippets_sql,
    plots_sql,
    movies_sql,
    views_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in named_queries()
    for module in MODULES
    if hasattr(module, name.upper())
}
INFERRED_SCHEMA_QUERIES = {"scan_json", "scan_csv_inferred"}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(archive, name):
    result = archive.result(name)
    expected = archive.duck.execute(STATEMENTS[name])
    assert [column for column, _ in result.dtypes] == [
        column[0] for column in expected.description
    ]
    assert_same_rows(result.rows, expected.fetchall())


@pytest.mark.parametrize("name", named_queries())
def test_query_runs_on_all_datasets_with_consistent_schema(sample, odd, empty, name):
    assert sample.rows(name) and odd.rows(name)
    schemas = {tuple(archive.result(name).dtypes) for archive in (sample, odd, empty)}
    assert len(schemas) == 1 or name in INFERRED_SCHEMA_QUERIES
