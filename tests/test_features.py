"""The feature table and its parts against the DuckDB statement, which lags by self-joins."""

import pytest
from pyspark.sql import functions as F

from panelcast.columns import TARGET
from panelcast.plans import jobs as J
from panelcast.plans import stages as S
from panelcast.plans.features import FEATURE_TABLE_SQL, MODEL_READY_TABLE_SQL, feature_subset_sql
from tests.compare import assert_matches_sql

PARTS = [
    (J.mean_enc_month, ["date_avg_item_cnt_lag_1"]),
    (J.mean_enc_item, ["date_item_avg_item_cnt_lag_1", "date_item_avg_item_cnt_lag_2", "date_item_avg_item_cnt_lag_3"]),
    (J.mean_enc_shop, ["date_shop_avg_item_cnt_lag_1", "date_shop_avg_item_cnt_lag_2", "date_shop_avg_item_cnt_lag_3"]),
    (J.mean_enc_category, ["date_cat_avg_item_cnt_lag_1"]),
    (J.mean_enc_shop_category, ["date_shop_cat_avg_item_cnt_lag_1"]),
    (J.mean_enc_shop_subtype, ["date_shop_subtype_avg_item_cnt_lag_1"]),
    (J.mean_enc_city, ["date_city_avg_item_cnt_lag_1"]),
    (J.mean_enc_item_city, ["date_item_city_avg_item_cnt_lag_1"]),
    (J.mean_enc_shop_item, ["date_shop_item_avg_item_cnt_lag_1"]),
    (J.price_trend, ["delta_price_lag"]),
    (J.revenue_trend, ["delta_revenue_lag_1"]),
    (J.calendar_features, ["month", "days", "item_shop_first_sale", "item_first_sale"]),
]


def test_feature_table(spark, small_dir, duck_small):
    assert_matches_sql(J.feature_table(spark, small_dir), duck_small, FEATURE_TABLE_SQL, rel=1e-9)


def test_feature_table_odd(spark, odd_dir, duck_odd):
    assert_matches_sql(J.feature_table(spark, odd_dir), duck_odd, FEATURE_TABLE_SQL, rel=1e-9)


def test_model_ready_table(spark, small_dir, duck_small):
    assert_matches_sql(J.model_ready_table(spark, small_dir), duck_small, MODEL_READY_TABLE_SQL, rel=1e-9)


@pytest.mark.parametrize("job,cols", PARTS, ids=[p[0].__name__ for p in PARTS])
def test_feature_parts(spark, small_dir, duck_small, job, cols):
    assert_matches_sql(job(spark, small_dir), duck_small, feature_subset_sql(cols), rel=1e-9)


def test_sums_known_before_the_panel_are_those_of_its_rows(spark, small_dir):
    panel, sums = S.panel_with_history(spark, small_dir, S.stored_facts(spark, small_dir))
    group = ["date_block_num", "shop_id", "shop_city", "item_category_id", "subtype_code"]
    made = panel.where("date_block_num < 34").groupBy(*group).agg(F.sum(TARGET), F.count("*")).collect()
    known = sums.groupBy(*group).agg(F.sum("_s"), F.sum("_n")).collect()
    assert made and {tuple(row) for row in known} == {tuple(row) for row in made}
