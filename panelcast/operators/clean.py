"""Cleaning of raw sales and forecast requests.

Sales rows must lie strictly inside the price and count bounds; returns and
fractional counts below 1 are zeroed; duplicate shops are merged into their
twins. Requests only get their shops merged and keep every row and ID.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import COUNT, PRICE, REQUEST_ID, SALES_COLUMNS, SHOP, ITEM
from panelcast.functions.columns import merge_shops, zero_below


def within_bounds(price_lower: float = D.PRICE_LOWER, price_upper: float = D.PRICE_UPPER,
                  count_upper: float = D.COUNT_UPPER) -> Column:
    """Strict bounds; a NULL or NaN price or count fails."""
    price, count = F.col(PRICE), F.col(COUNT)
    ok = (price > price_lower) & (price < price_upper) & (count < count_upper)
    ok = ok & ~F.isnan(price) & ~F.isnan(count)
    return F.coalesce(ok, F.lit(False))


def filter_outliers(sales: DataFrame, **bounds) -> DataFrame:
    return sales.filter(within_bounds(**bounds))


def zero_returns(sales: DataFrame, threshold: float = D.RETURN_BELOW) -> DataFrame:
    return sales.withColumn(COUNT, zero_below(COUNT, threshold))


def remap_shops(df: DataFrame, merges: Mapping[int, int] = D.SHOP_MERGES) -> DataFrame:
    return df.withColumn(SHOP, merge_shops(SHOP, merges))


def clean_sales(sales: DataFrame, merges: Mapping[int, int] = D.SHOP_MERGES, **bounds) -> DataFrame:
    """Filter outliers, zero returns and merge shops; one output row per kept row."""
    return (sales.transform(lambda d: filter_outliers(d, **bounds))
            .transform(zero_returns)
            .transform(lambda d: remap_shops(d, merges))
            .select(*SALES_COLUMNS))


def clean_requests(requests: DataFrame, merges: Mapping[int, int] = D.SHOP_MERGES) -> DataFrame:
    """Requests with merged shops; no row is dropped."""
    return remap_shops(requests, merges).select(REQUEST_ID, SHOP, ITEM)


# Oracle: cleaned sales in DuckDB SQL over the raw table.
CLEAN_SALES_SQL = """
SELECT date, date_block_num,
       CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 11 THEN 10 WHEN 40 THEN 39 ELSE shop_id END::BIGINT AS shop_id,
       item_id, item_price,
       CASE WHEN item_cnt_day < 1 THEN 0.0 ELSE item_cnt_day END AS item_cnt_day
FROM sales_train
WHERE item_price > 0 AND item_price < 100000 AND item_cnt_day < 1000
  AND NOT isnan(item_price) AND NOT isnan(item_cnt_day)
"""

# Oracle: requests with merged shops.
CLEAN_REQUESTS_SQL = """
SELECT ID,
       CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 11 THEN 10 WHEN 40 THEN 39 ELSE shop_id END::BIGINT AS shop_id,
       item_id
FROM forecast_requests
"""
