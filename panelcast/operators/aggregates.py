"""Monthly and all-history aggregates of the sales table.

Most are hash aggregates with a map-side partial step, so a hot shop or item is
pre-combined before the shuffle. Those that the panel and the sparse dataset are
made from have nearly as many keys as rows, which are dealt out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import BLOCK, COUNT, ITEM, PRICE, SHOP, TARGET
from panelcast.functions.columns import revenue
from panelcast.operators.clean import CLEAN_SALES_SQL, remap_shops, within_bounds, zero_returns

# Prices are added up exactly, so that equal means are equal.
PRICE_TYPE = "decimal(14,2)"


def _upto(df: DataFrame, last_block: int | None) -> DataFrame:
    return df if last_block is None else df.filter(F.col(BLOCK) <= last_block)


def dealt_by_item(sales: DataFrame, per_task: int = D.SALES_ROWS_PER_TASK) -> DataFrame:
    """``sales`` with all rows of an item in one task, for sums per (block, shop, item).

    Few rows share such a key. Adding them up before they are dealt out would save little, and the keys of a task, which reads
    tens of millions of rows from a well packed file, would not fit in memory.
    """
    return sales.repartition(max(-(-sales.count() // per_task), sales.sparkSession.sparkContext.defaultParallelism), ITEM)


def monthly_sales(cleaned: DataFrame) -> DataFrame:
    """Sum of cleaned daily quantity per (block, shop, item), unclipped."""
    return cleaned.groupBy(BLOCK, SHOP, ITEM).agg(F.sum(COUNT).alias(TARGET))


def monthly_facts(sales: DataFrame) -> DataFrame:
    """All that the panel and its trends need of the sales, in one pass and one row per (block, shop, item).

    Besides the monthly total of ``monthly_sales``: the prices' exact sum and number, and the revenue. ``sales`` may be raw or
    cleaned. Rows that cleaning drops add nothing, but their keys stay with ``price_rows`` 0, so the latest month shows.
    """
    dealt = dealt_by_item(sales.select(BLOCK, SHOP, ITEM, PRICE, COUNT))
    ok, merged = F.col("_ok"), remap_shops(zero_returns(dealt.withColumn("_ok", within_bounds())))
    return merged.groupBy(BLOCK, SHOP, ITEM).agg(
        F.sum(F.when(ok, F.col(COUNT))).alias(TARGET), F.sum(F.when(ok, F.col(PRICE)).cast(PRICE_TYPE)).alias("price_sum"),
        F.count_if(ok).alias("price_rows"), F.sum(F.when(ok, revenue(PRICE, COUNT))).alias("revenue"))


def monthly_price_and_sales(raw: DataFrame) -> DataFrame:
    """Per key of the raw sales: unweighted mean price and summed quantity (0 when all NULL)."""
    return dealt_by_item(raw.select(BLOCK, SHOP, ITEM, PRICE, COUNT)).groupBy(BLOCK, SHOP, ITEM).agg(
        F.avg(PRICE).alias(PRICE),
        F.coalesce(F.sum(COUNT), F.lit(0.0)).alias(COUNT),
    )


def item_avg_price(cleaned: DataFrame, last_block: int | None = None) -> DataFrame:
    """Unweighted mean price per item over all history (or up to ``last_block``).

    By default later months are included, so a feature built from it looks ahead.
    """
    return _upto(cleaned, last_block).groupBy(ITEM).agg(F.avg(PRICE).alias("item_avg_price"))


def item_month_avg_price(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(BLOCK, ITEM).agg(F.avg(PRICE).alias("item_month_avg_price"))


def shop_month_revenue(cleaned: DataFrame) -> DataFrame:
    """Revenue per (block, shop): sum of price times cleaned quantity."""
    return cleaned.groupBy(BLOCK, SHOP).agg(F.sum(revenue(PRICE, COUNT)).alias("shop_month_revenue"))


def shop_avg_revenue(month_revenue: DataFrame, last_block: int | None = None) -> DataFrame:
    """Mean monthly revenue over the months in which the shop has rows."""
    return _upto(month_revenue, last_block).groupBy(SHOP).agg(F.avg("shop_month_revenue").alias("shop_avg_revenue"))


# Oracles in DuckDB SQL over the raw tables.
MONTHLY_SALES_SQL = """
SELECT date_block_num, shop_id, item_id, SUM(item_cnt_day) AS item_cnt_month
FROM ({clean}) GROUP BY 1, 2, 3
"""
MONTHLY_PRICE_AND_SALES_SQL = """
SELECT date_block_num, shop_id, item_id,
       AVG(CASE WHEN isnan(item_price) THEN NULL ELSE item_price END) AS item_price,
       COALESCE(SUM(CASE WHEN isnan(item_cnt_day) THEN NULL ELSE item_cnt_day END), 0.0) AS item_cnt_day
FROM sales_train GROUP BY 1, 2, 3
"""
ITEM_AVG_PRICE_SQL = """
SELECT item_id, AVG(item_price) AS item_avg_price FROM ({clean}) GROUP BY 1
"""
ITEM_MONTH_AVG_PRICE_SQL = """
SELECT date_block_num, item_id, AVG(item_price) AS item_month_avg_price FROM ({clean}) GROUP BY 1, 2
"""
SHOP_MONTH_REVENUE_SQL = """
SELECT date_block_num, shop_id, SUM(item_price * item_cnt_day) AS shop_month_revenue FROM ({clean}) GROUP BY 1, 2
"""
SHOP_AVG_REVENUE_SQL = """
SELECT shop_id, AVG(shop_month_revenue) AS shop_avg_revenue FROM (
  SELECT date_block_num, shop_id, SUM(item_price * item_cnt_day) AS shop_month_revenue FROM ({clean}) GROUP BY 1, 2
) GROUP BY 1
"""

MONTHLY_SALES_SQL = MONTHLY_SALES_SQL.format(clean=CLEAN_SALES_SQL)
ITEM_AVG_PRICE_SQL = ITEM_AVG_PRICE_SQL.format(clean=CLEAN_SALES_SQL)
ITEM_MONTH_AVG_PRICE_SQL = ITEM_MONTH_AVG_PRICE_SQL.format(clean=CLEAN_SALES_SQL)
SHOP_MONTH_REVENUE_SQL = SHOP_MONTH_REVENUE_SQL.format(clean=CLEAN_SALES_SQL)
SHOP_AVG_REVENUE_SQL = SHOP_AVG_REVENUE_SQL.format(clean=CLEAN_SALES_SQL)
