"""Data-quality checks: quarantine of failing sales rows, request flags and
referential integrity counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import CATEGORY, COUNT, ITEM, PAIR, PRICE, REQUEST_ID, SALES_COLUMNS, SHOP
from panelcast.functions.columns import merge_shops
from panelcast.operators.joins import broadcast_if_small


def quarantine_reason(price_lower: float = D.PRICE_LOWER, price_upper: float = D.PRICE_UPPER,
                      count_upper: float = D.COUNT_UPPER):
    """The first failed check of a raw row, NULL when the row passes the cleaning bounds."""
    price, count = F.col(PRICE), F.col(COUNT)
    return (F.when(count.isNull() | F.isnan(count), F.lit("null_count"))
            .when(price.isNull() | F.isnan(price), F.lit("null_price"))
            .when((price <= price_lower) | (price >= price_upper), F.lit("price_out_of_range"))
            .when(count >= count_upper, F.lit("count_too_large")))


def validate_sales(raw: DataFrame, **bounds) -> DataFrame:
    """Every raw row with ``reason`` (NULL for rows that pass)."""
    return raw.select(*SALES_COLUMNS, quarantine_reason(**bounds).alias("reason"))


def reason_counts(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def validate_requests(requests: DataFrame, items: DataFrame,
                      merges: Mapping[int, int] = D.SHOP_MERGES) -> DataFrame:
    """Flags per request: merged shop, item known to the catalogue, pair repeated after merging.

    Repeats are found by a pair count joined back (a partial aggregate, so a
    hot pair is pre-combined), not by a window that would put a hot pair in
    one task.
    """
    merged = requests.select(REQUEST_ID, merge_shops(SHOP, merges).alias(SHOP), ITEM,
                             F.col(SHOP).isin(list(merges)).alias("shop_remapped"))
    known, _ = broadcast_if_small(items.select(ITEM).distinct().withColumn("item_known", F.lit(True)))
    pair_counts = merged.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_n"))
    return (merged.join(known, on=ITEM, how="left").join(pair_counts, on=list(PAIR), how="left")
            .select(REQUEST_ID, SHOP, ITEM, "shop_remapped",
                    F.coalesce(F.col("item_known"), F.lit(False)).alias("item_known"),
                    (F.col("_n") > 1).alias("duplicate_pair")))


def _unknown(rows: DataFrame, key: str, dim: DataFrame, name: str) -> DataFrame:
    ids, _ = broadcast_if_small(dim.select(key).distinct())
    return rows.select(key).join(ids, on=key, how="left_anti").agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check_name"), "rows")


def integrity_report(sales: DataFrame, requests: DataFrame, items: DataFrame, shops: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """Rows whose shop, item or category id has no dimension row, per check."""
    parts = [
        _unknown(sales, SHOP, shops, "sales_unknown_shop"),
        _unknown(sales, ITEM, items, "sales_unknown_item"),
        _unknown(requests, SHOP, shops, "requests_unknown_shop"),
        _unknown(requests, ITEM, items, "requests_unknown_item"),
        _unknown(items, CATEGORY, categories, "items_unknown_category"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Oracles in DuckDB SQL over the raw tables.
SALES_VALIDATION_QUARANTINE_SQL = """
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day,
       CASE WHEN item_cnt_day IS NULL OR isnan(item_cnt_day) THEN 'null_count'
            WHEN item_price IS NULL OR isnan(item_price) THEN 'null_price'
            WHEN item_price <= 0 OR item_price >= 100000 THEN 'price_out_of_range'
            WHEN item_cnt_day >= 1000 THEN 'count_too_large' END AS reason
FROM sales_train
"""
REQUESTS_VALIDATION_SQL = """
WITH m AS (
  SELECT ID, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 11 THEN 10 WHEN 40 THEN 39 ELSE shop_id END::BIGINT AS shop_id,
         item_id, shop_id IN (0, 1, 11, 40) AS shop_remapped
  FROM forecast_requests)
SELECT ID, shop_id, item_id, shop_remapped,
       item_id IN (SELECT item_id FROM item_catalog) AS item_known,
       COUNT(*) OVER (PARTITION BY shop_id, item_id) > 1 AS duplicate_pair
FROM m
"""
REFERENCE_INTEGRITY_REPORT_SQL = """
SELECT 'sales_unknown_shop' AS check_name, COUNT(*) AS rows FROM sales_train WHERE shop_id NOT IN (SELECT shop_id FROM shops)
UNION ALL SELECT 'sales_unknown_item', COUNT(*) FROM sales_train WHERE item_id NOT IN (SELECT item_id FROM item_catalog)
UNION ALL SELECT 'requests_unknown_shop', COUNT(*) FROM forecast_requests WHERE shop_id NOT IN (SELECT shop_id FROM shops)
UNION ALL SELECT 'requests_unknown_item', COUNT(*) FROM forecast_requests WHERE item_id NOT IN (SELECT item_id FROM item_catalog)
UNION ALL SELECT 'items_unknown_category', COUNT(*) FROM item_catalog
  WHERE item_category_id NOT IN (SELECT item_category_id FROM item_categories)
"""
