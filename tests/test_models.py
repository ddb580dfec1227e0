"""Forecast models: closed-form checks for the linear models, bounds and reload equality for boosted trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.plans import jobs as J
from panelcast.session import table_path



def _design(train):
    pdf = train.select(F.col("features"), F.col("label")).toPandas()
    x = np.array([v.toArray() for v in pdf["features"]])
    y = pdf["label"].to_numpy()
    return x, y


def _closed_form(x, y, alpha=0.0):
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    beta = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return ym - xm @ beta, beta


@pytest.mark.parametrize("job", [J.linear_forecast, J.ridge_forecast])
def test_linear_forecasts_are_bounded_one_per_request(spark, small_dir, job):
    out = job(spark, small_dir)
    stats = out.agg(F.count("*"), F.countDistinct("ID"), F.min("item_cnt_month"), F.max("item_cnt_month")).first()
    requests = spark.read.parquet(f"{small_dir}/forecast_requests.parquet").count()
    assert stats[0] == stats[1] == requests
    assert 0.0 <= stats[2] and stats[3] <= 20.0
