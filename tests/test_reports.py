from pathlib import Path

import pytest

from tallyhall import schemas
from tallyhall.operators import reports
from tallyhall.schemas import Serving
from tallyhall.sources.dashboard import read_report, refresh_report
from tests.builders import make_df
from tests.comparing import assert_rows_equal


@pytest.fixture
def tables(spark):
    city_rows = [(f"{i:05d}", "60000", "C01", 1000 * i) for i in range(990, 1010)]
    city_minute_df = make_df(spark, schemas.CITY_MINUTE, city_rows)
    department_block_df = make_df(
        spark, schemas.DEPARTMENT_BLOCK, [("01", "gauche", 4)]
    )
    return Serving(
        city_minute_df,
        city_minute_df.select(*schemas.CANDIDATE_CITY.names),
        department_block_df,
    )


def test_leading_blocks_breaks_ties_by_name_and_gives_zero_share_without_votes(spark):
    rows = [("01", "gauche", 4), ("01", "centre", 4), ("01", "autre", 2)]
    rows += [("02", "Centre", None), ("02", "autre", 0)]
    leaders_df = reports.leading_blocks(make_df(spark, schemas.DEPARTMENT_BLOCK, rows))
    assert_rows_equal(
        leaders_df,
        [("01", "centre", "Centre", 4, 10, 0.4), ("02", "Centre", "Centre", 0, 0, 0.0)],
    )


def test_headline_kpis_use_thousands_separators(tables, candidates):
    kpis_df = reports.headline_kpis(tables.candidate_city, candidates)
    assert_rows_equal(kpis_df, [(19_990_000, "19,990,000", "C01", "Liste du Pont")])


def test_refresh_replaces_fallback_panel_with_map(
    spark, tables, candidates, communes, folder
):
    def count_rows_by_panel():
        return dict(read_report(spark, folder).groupBy("panel").count().collect())

    common_panels = {
        "total": 1,
        "candidate": 1,
        "party": 1,
        "block": 1,
        "minute": 1,
        "commune": 10,
    }
    cities_only = tables._replace(department_block=tables.department_block.limit(0))
    refresh_report(cities_only, candidates, communes, folder)
    assert count_rows_by_panel() == {**common_panels, "map_fallback": 15}
    refresh_report(tables, candidates, communes, folder)
    assert count_rows_by_panel() == {**common_panels, "map": 1}


def test_refresh_warns_and_skips_report_when_city_tables_are_empty(
    tables, candidates, communes, folder, caplog
):
    departments_only = Serving(
        tables.city_minute.limit(0),
        tables.candidate_city.limit(0),
        tables.department_block,
    )
    assert refresh_report(
        departments_only, candidates, communes, f"{folder}/report"
    ).isEmpty()
    assert (
        "city tables are empty" in caplog.text and not Path(folder, "report").exists()
    )
    assert_rows_equal(
        reports.build_map_panel(departments_only, communes), [("none", "", None, None)]
    )
