"""Quantiles and distances between distributions, against plain versions."""

import numpy as np
import pytest
from panelcast.operators import profile as PR
from panelcast.plans import jobs as J
from panelcast.plans.features import FEATURE_DRIFT_REPORT_SQL
from panelcast.sources import tables as TB
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(3)
    rows = [("train" if i % 3 else "score", float(rng.integers(0, 40)) if i % 7 else None, int(rng.integers(0, 6) ** (1 + i % 2)),
             None) for i in range(600)]
    return spark.createDataFrame(rows, "split string, amount double, code int, nothing double")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_describe_matches_sql(spark, request, folder):
    sales = TB.read_sales(spark, request.getfixturevalue(f"{folder}_dir"))
    assert_matches_sql(PR.describe(sales, partitions=9), request.getfixturevalue(f"duck_{folder}"), PR.DESCRIBE_SALES_SQL)


def test_drift_report_matches_sql(spark, small_dir, duck_small):
    assert_matches_sql(J.feature_drift_report(spark, small_dir), duck_small, FEATURE_DRIFT_REPORT_SQL)
