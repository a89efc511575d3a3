"""Test that every plan with a reference SQL query returns the same results as that query."""

from functools import partial

import pytest

from tallyhall.core.session import run_concurrently
from tallyhall.plans import sql
from tallyhall.plans.catalog import discover_plans
from tests.comparing import assert_matches_sql, open_in_duckdb

STATEMENTS = sql.load_statements()

# These plans fail without at least one valid commune, so they skip the empty dataset.
REQUIRES_COMMUNES = ("load_communes_file",)


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_typical_edge_case_and_empty_datasets(
    spark, small_dataset, odd_dataset, empty_dataset, name
):
    def check_dataset(dataset):
        assert_matches_sql(
            discover_plans()[name](spark, dataset),
            open_in_duckdb(dataset),
            STATEMENTS[name],
        )

    datasets = [small_dataset, odd_dataset] + (
        [] if name in REQUIRES_COMMUNES else [empty_dataset]
    )
    run_concurrently(spark, (partial(check_dataset, dataset) for dataset in datasets))
