"""Forecasts for items that never sold, from how earlier items sold in their first month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import BLOCK, CATEGORY, ITEM, REQUEST_ID, SHOP, TARGET
from panelcast.functions.columns import clip
from panelcast.operators.clean import CLEAN_REQUESTS_SQL, CLEAN_SALES_SQL
from panelcast.operators.panel import FULL_PANEL_SQL


def launch_totals(monthly: DataFrame, categories: DataFrame) -> DataFrame:
    """(shop_id, item_category_id, rows, total) of the first-month panel rows of all items.

    An item has one such row for each shop active in its first month. They are counted from the months' shops and
    launched items, so the panel itself is not needed. Items sold in block 0 may be older and are left out.
    """
    firsts = (monthly.groupBy(ITEM).agg(F.min(BLOCK).alias(BLOCK)).where(F.col(BLOCK) > 0)
              .join(categories, ITEM, "left"))
    launched = firsts.groupBy(BLOCK, CATEGORY).agg(F.count(F.lit(1)).alias("rows"))
    rows = monthly.select(BLOCK, SHOP).distinct().join(launched, BLOCK).select(SHOP, CATEGORY, "rows", F.lit(0.0).alias("total"))
    sold = monthly.join(firsts, [BLOCK, ITEM]).select(
        SHOP, CATEGORY, F.lit(0).cast("long").alias("rows"), clip(F.coalesce(TARGET, F.lit(0.0))).alias("total"))
    return rows.unionByName(sold).groupBy(SHOP, CATEGORY).agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))


def new_item_forecast(monthly: DataFrame, requests: DataFrame, items: DataFrame) -> DataFrame:
    """(ID, shop_id, item_id, item_cnt_month, basis) for each request of an item without sales in ``monthly``.

    The forecast is the mean first month of earlier items: of the same category in the same shop, else of the category,
    else of all items; ``basis`` tells which. Without any earlier launch it is 0.
    """
    categories = items.groupBy(ITEM).agg(F.min(CATEGORY).alias(CATEGORY))
    launches = launch_totals(monthly, categories).checkpoint(eager=True)
    mean = F.sum("total") / F.sum("rows")
    known = launches.where(F.col(CATEGORY).isNotNull())
    in_shop = known.groupBy(SHOP, CATEGORY).agg(mean.alias("_in_shop"))
    anywhere = known.groupBy(CATEGORY).agg(mean.alias("_anywhere"))
    overall = launches.agg(mean).first()[0] or 0.0
    basis = (F.when(F.col("_in_shop").isNotNull(), "shop_category").when(F.col("_anywhere").isNotNull(), "category")
             .otherwise("all"))
    return (requests.join(monthly.select(ITEM).distinct(), ITEM, "left_anti").join(categories, ITEM, "left")
            .join(in_shop, [SHOP, CATEGORY], "left").join(anywhere, CATEGORY, "left")
            .select(REQUEST_ID, SHOP, ITEM, F.coalesce("_in_shop", "_anywhere", F.lit(overall)).alias(TARGET),
                    basis.alias("basis")))


# The same in DuckDB SQL, from the rows of the whole panel.
NEW_ITEM_FORECAST_SQL = f"""
WITH cleaned AS ({CLEAN_SALES_SQL}),
category AS (SELECT item_id, MIN(item_category_id) AS c FROM item_catalog GROUP BY item_id),
launch AS (
  SELECT p.shop_id, c, p.item_cnt_month AS q
  FROM ({FULL_PANEL_SQL}) p
  JOIN (SELECT item_id, MIN(date_block_num) AS date_block_num FROM cleaned GROUP BY item_id) f USING (item_id, date_block_num)
  LEFT JOIN category USING (item_id) WHERE p.date_block_num > 0),
in_shop AS (SELECT shop_id, c, AVG(q) AS s FROM launch WHERE c IS NOT NULL GROUP BY ALL),
anywhere AS (SELECT c, AVG(q) AS a FROM launch WHERE c IS NOT NULL GROUP BY ALL)
SELECT r.ID, r.shop_id, r.item_id, COALESCE(s, a, (SELECT AVG(q) FROM launch), 0) AS item_cnt_month,
       CASE WHEN s IS NOT NULL THEN 'shop_category' WHEN a IS NOT NULL THEN 'category' ELSE 'all' END AS basis
FROM ({CLEAN_REQUESTS_SQL}) r LEFT JOIN category USING (item_id)
LEFT JOIN in_shop ON in_shop.shop_id = r.shop_id AND in_shop.c = category.c
LEFT JOIN anywhere ON anywhere.c = category.c
WHERE r.item_id NOT IN (SELECT item_id FROM cleaned WHERE item_id IS NOT NULL)
"""
