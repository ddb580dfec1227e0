"""Forecasts of items without sales against their DuckDB statement."""

import pytest

from panelcast.operators.launches import NEW_ITEM_FORECAST_SQL
from panelcast.plans import jobs as J
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("which", ["small", "odd"])
def test_new_items_follow_earlier_launches(spark, small_dir, odd_dir, duck_small, duck_odd, which):
    folder, con = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    assert_matches_sql(J.new_item_forecast(spark, folder), con, NEW_ITEM_FORECAST_SQL)
