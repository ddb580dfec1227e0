"""Stage-one jobs against their DuckDB statements, on the small and the odd tables."""

import pytest

from panelcast.models.baseline import PREVIOUS_VALUE_FORECAST_SQL
from panelcast.operators import aggregates as A
from panelcast.operators import clean as C
from panelcast.operators import dimensions as DIM
from panelcast.operators import panel as P
from panelcast.operators import seasonality as SE
from panelcast.plans import jobs as J
from tests.compare import assert_matches_sql

CASES = [
    (J.clean_sales, C.CLEAN_SALES_SQL),
    (J.clean_requests, C.CLEAN_REQUESTS_SQL),
    (J.shop_attributes, DIM.SHOP_ATTRIBUTES_SQL),
    (J.shop_dimension, DIM.SHOP_DIMENSION_SQL),
    (J.category_attributes, DIM.CATEGORY_ATTRIBUTES_SQL),
    (J.category_dimension, DIM.CATEGORY_DIMENSION_SQL),
    (J.item_tags, DIM.ITEM_TAGS_SQL),
    (J.item_name_clean, DIM.ITEM_NAME_CLEAN_SQL),
    (J.item_platform, DIM.ITEM_PLATFORM_SQL),
    (J.label_encode, DIM.LABEL_ENCODE_SQL),
    (J.item_dimension, DIM.ITEM_DIMENSION_SQL),
    (J.monthly_sales, A.MONTHLY_SALES_SQL),
    (J.monthly_price_and_sales, A.MONTHLY_PRICE_AND_SALES_SQL),
    (J.item_avg_price, A.ITEM_AVG_PRICE_SQL),
    (J.item_month_avg_price, A.ITEM_MONTH_AVG_PRICE_SQL),
    (J.shop_month_revenue, A.SHOP_MONTH_REVENUE_SQL),
    (J.category_seasonality, SE.CATEGORY_SEASONALITY_SQL),
    (J.shop_avg_revenue, A.SHOP_AVG_REVENUE_SQL),
    (J.full_panel, P.FULL_PANEL_SQL),
    (J.period_grid, P.PERIOD_GRID_SQL),
    (J.grid_size_per_month, P.GRID_SIZE_PER_MONTH_SQL),
    (J.panel_target_lags, P.PANEL_TARGET_LAGS_SQL),
    (J.next_period_join, P.NEXT_PERIOD_JOIN_SQL),
    (J.previous_value_forecast, PREVIOUS_VALUE_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, duck_small, job, sql):
    assert_matches_sql(job(spark, small_dir), duck_small, sql, rel=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql, rel=1e-9)
