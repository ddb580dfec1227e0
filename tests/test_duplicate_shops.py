"""Shops under two ids, against SQL and on made-up names."""

import pytest

from panelcast.operators import duplicate_shops as DS
from panelcast.plans import jobs as J
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_candidates_match_sql(spark, request, folder):
    data_dir, con = request.getfixturevalue(f"{folder}_dir"), request.getfixturevalue(f"duck_{folder}")
    assert_matches_sql(J.duplicate_shop_candidates(spark, data_dir), con, DS.DUPLICATE_SHOP_CANDIDATES_SQL)


def test_the_shop_that_sold_last_stays(spark):
    shops = spark.createDataFrame([(1, "Town Mall A"), (2, "!town, mall (a)"), (3, "A mall: TOWN"), (4, "..."), (5, "..."), (6, "Town B")],
                                  "shop_id long, shop_name string")
    sales = spark.createDataFrame([(1, 4), (1, 5), (2, 5), (2, 6), (2, 6)], "shop_id long, date_block_num int")
    found = {tuple(row) for row in DS.duplicate_shops(shops, sales).collect()}
    assert found == {(1, 2, 1.0, 1), (3, 1, 1.0, 0), (3, 2, 1.0, 0)}
