"""The price-lag and dense forecasts, and the feature table without look-ahead."""

import pytest
from pyspark.sql import functions as F

from panelcast.columns import KEY
from panelcast.plans import jobs as J
from panelcast.sources import tables as TB


@pytest.mark.parametrize("job", [J.gbt_price_forecast, J.dense_gbt_forecast])
def test_every_request_gets_one_bounded_forecast(spark, small_dir, job):
    out = job(spark, small_dir)
    ids = {row.ID for row in TB.read_requests(spark, small_dir).select("ID").collect()}
    made = {row.ID: row.item_cnt_month for row in out.collect()}
    assert made.keys() == ids and out.count() == len(ids)
    assert 0 <= min(made.values()) < max(made.values()) <= 20


def test_cutoff_changes_only_the_trends(spark, small_dir):
    cut, full = J.feature_table_cutoff(spark, small_dir), J.feature_table(spark, small_dir)
    trends = ("delta_price_lag", "delta_revenue_lag_1")
    assert cut.drop(*trends).exceptAll(full.drop(*trends)).isEmpty()
    assert cut.count() == full.count()
    assert not cut.select(*KEY, *trends).exceptAll(full.select(*KEY, *trends)).isEmpty()
    # With every month in the baselines the cut changes nothing.
    same = J.feature_table_cutoff(spark, small_dir, held_out_from=34).where(F.col("date_block_num") > 30)
    assert same.exceptAll(full).isEmpty()
