"""Jobs that combine or compare several models on the sparse dataset."""

import pytest
from pyspark.sql import functions as F

from panelcast.plans import jobs as J
from panelcast.sources import tables as TB


def test_months_are_scored_as_if_padded(spark, small_dir):
    found = {row.date_block_num: row for row in J.backtest_models(spark, small_dir).collect()}
    assert sorted(found) == list(range(23, 33))
    clipped = "least(greatest(coalesce({}, 0), 0), 20)".format
    error = f"sqrt(avg(pow({clipped('item_cnt_day')} - {clipped('item_shop_cnt_day_lag_1')}, 2)))"
    for month in (23, 32):
        padded = J.sparse_dataset(spark, small_dir, month, month + 1).agg(F.count("*"), F.expr(error)).first()
        assert found[month].rows == padded[0]
        assert found[month].previous_rmse == pytest.approx(padded[1])
    assert all(row.boosted_rmse < row.previous_rmse for row in found.values())


@pytest.mark.parametrize("job", [J.ensemble_average_forecast, J.stacked_forecast])
def test_combined_forecasts_are_bounded_one_per_request(spark, small_dir, job):
    made = [(row.ID, row.item_cnt_month) for row in job(spark, small_dir).collect()]
    assert sorted(i for i, _ in made) == sorted(row.ID for row in TB.read_requests(spark, small_dir).select("ID").collect())
    assert 0 <= min(value for _, value in made) < max(value for _, value in made) <= 20
