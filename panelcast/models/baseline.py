"""Previous-month forecasts: the naive baseline to beat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import BLOCK, COUNT, ITEM, PAIR, REQUEST_ID, SHOP, TARGET
from panelcast.functions.columns import clip


def previous_value_forecast(raw_sales: DataFrame, requests: DataFrame, block: int = D.LAST_HISTORY_BLOCK) -> DataFrame:
    """Each request's raw quantity of ``block`` (returns net off, nothing cleaned), 0 when absent, clipped.

    Only the one month is aggregated; shops are taken as given.
    """
    month = (raw_sales.filter(F.col(BLOCK) == block).groupBy(*PAIR).agg(F.sum(COUNT).alias("_s")))
    return requests.join(month, on=list(PAIR), how="left").select(
        REQUEST_ID, clip(F.coalesce(F.col("_s"), F.lit(0.0))).alias(TARGET))


def backtest_previous_value(panel: DataFrame, first_block: int = 1, last_block: int = D.LAST_HISTORY_BLOCK) -> DataFrame:
    """RMSE per block of forecasting each panel row by its pair's target one block earlier (``item_cnt_month_lag_1``, 0 when absent)."""
    scored = panel.filter(F.col(BLOCK) <= last_block).select(
        BLOCK, TARGET, F.coalesce(F.col(f"{TARGET}_lag_1"), F.lit(0.0)).alias("_forecast"))
    return (scored.filter(F.col(BLOCK) >= first_block).groupBy(BLOCK)
            .agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(F.pow(F.col(TARGET) - F.col("_forecast"), 2))).alias("rmse")))


# Oracle in DuckDB SQL over the raw tables.
PREVIOUS_VALUE_FORECAST_SQL = """
SELECT r.ID,
       LEAST(GREATEST(COALESCE(m.s, 0.0), 0.0), 20.0) AS item_cnt_month
FROM forecast_requests r
LEFT JOIN (SELECT shop_id, item_id, SUM(CASE WHEN isnan(item_cnt_day) THEN NULL ELSE item_cnt_day END) AS s
           FROM sales_train WHERE date_block_num = 33 GROUP BY 1, 2) m
  ON m.shop_id = r.shop_id AND m.item_id = r.item_id
"""


def _backtest_sql() -> str:
    from panelcast.operators.panel import _PANEL_CTE

    return _PANEL_CTE + """
SELECT p.date_block_num, COUNT(*) AS rows,
       SQRT(AVG(POWER(p.item_cnt_month - COALESCE(q.item_cnt_month, 0.0), 2))) AS rmse
FROM panel p
LEFT JOIN panel q ON q.shop_id = p.shop_id AND q.item_id = p.item_id AND q.date_block_num = p.date_block_num - 1
WHERE p.date_block_num BETWEEN 1 AND 33
GROUP BY 1
"""


BACKTEST_PREVIOUS_VALUE_SQL = _backtest_sql()
