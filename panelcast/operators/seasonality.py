"""Seasonal index of item categories: a month's sales over the trend around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import BLOCK, CATEGORY, COUNT, ITEM
from panelcast.operators.clean import CLEAN_SALES_SQL

# Months before and after a month that its trend covers; those at the ends count half.
HALF_YEAR = 6


def category_seasonality(cleaned: DataFrame, items: DataFrame, last_block: int) -> DataFrame:
    """(item_category_id, month, seasonal_index, blocks) for every category with a sale and month of the year.

    The index is the mean of quantity over its centred twelve-month trend, in the ``blocks`` months whose trend lies
    within blocks 0 to ``last_block`` and is positive. Months without sales count as zero, and an index without any such
    month is NULL. ``items`` has one row per item; sales of other items are left out.
    """
    # Items are summed first, so the join and everything after it work on months times items.
    sold = (cleaned.groupBy(BLOCK, ITEM).agg(F.sum(COUNT).alias("_sold"))
            .join(items.select(ITEM, CATEGORY), ITEM).groupBy(CATEGORY, BLOCK).agg(F.sum("_sold").alias("_sold")))
    months = F.explode(F.sequence(F.lit(0), F.lit(max(last_block, 11)))).alias(BLOCK)
    grid = (sold.select(CATEGORY).distinct().select(CATEGORY, months).join(sold, [CATEGORY, BLOCK], "left")
            .withColumn("_sold", F.coalesce("_sold", F.lit(0.0))))
    by_month = Window.partitionBy(CATEGORY).orderBy(BLOCK)
    wide = F.sum("_sold").over(by_month.rowsBetween(-HALF_YEAR, HALF_YEAR))
    inner = F.sum("_sold").over(by_month.rowsBetween(1 - HALF_YEAR, HALF_YEAR - 1))
    usable = F.col(BLOCK).between(HALF_YEAR, last_block - HALF_YEAR) & (F.col("_trend") > 0)
    ratio = F.when(usable, F.col("_sold") / F.col("_trend"))
    return (grid.withColumn("_trend", (wide + inner) / 2 / 12)
            .groupBy(CATEGORY, (F.col(BLOCK) % 12).cast("int").alias("month"))
            .agg(F.avg(ratio).alias("seasonal_index"), F.count(ratio).alias("blocks")))


# The same in DuckDB SQL, for sales that end with block 33.
CATEGORY_SEASONALITY_SQL = f"""
WITH cleaned AS ({CLEAN_SALES_SQL}),
q AS (
  SELECT item_category_id, date_block_num AS b, SUM(item_cnt_day) AS q
  FROM cleaned JOIN (SELECT DISTINCT item_id, item_category_id FROM item_catalog) USING (item_id) GROUP BY ALL),
trend AS (
  SELECT c.item_category_id, m.b, SUM(q.q * CASE WHEN abs(q.b - m.b) = 6 THEN 0.5 ELSE 1 END) / 12 AS t
  FROM (SELECT DISTINCT item_category_id FROM q) c CROSS JOIN (SELECT unnest(range(6, 28)) AS b) m
  JOIN q ON q.item_category_id = c.item_category_id AND q.b BETWEEN m.b - 6 AND m.b + 6 GROUP BY ALL),
ratio AS (
  SELECT item_category_id, b % 12 AS month, COALESCE(q, 0) / t AS r
  FROM trend LEFT JOIN q USING (item_category_id, b) WHERE t > 0)
SELECT c.item_category_id, m.month::INT AS month, AVG(r) AS seasonal_index, COUNT(r) AS blocks
FROM (SELECT DISTINCT item_category_id FROM q) c CROSS JOIN (SELECT unnest(range(12)) AS month) m
LEFT JOIN ratio USING (item_category_id, month) GROUP BY ALL
"""
