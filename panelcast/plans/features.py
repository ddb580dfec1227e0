"""The 33-column feature table built from the dense panel.

``panel_features`` makes it in the pass that generates the panel. For months of
a panel that is stored, ``build_feature_table`` works on their rows alone:
1. Six dimension-bounded group means come from one (block, shop, category)
   rollup, checked and broadcast back.
2. The rows are hash-partitioned by item once. Item-level joins (price
   profile) and every window (item means, item-city means, pair lags, ages)
   are keyed by sets that contain the item, so they reuse that one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import BLOCK, CATEGORY, ITEM, SHOP, TARGET
from panelcast.functions.columns import days_in_month, month_of_year
from panelcast.operators.distributions import feature_drift_sql
from panelcast.operators.encodings import attach_rollup, later, panel_sums, rollup_means
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.panel import (if_item_existed, item_first, item_group_mean_lag, item_mean_lag, pair_first, panel_partitions,
                                       running_first, target_lag, with_exact_lags)
from panelcast.operators.trends import (FIRST_BLOCK, item_first_blocks, item_month_deltas, panel_price_trend,
                                         price_lag_columns, price_trend, revenue_trend, shop_revenue_ratio)

DIMENSION_COLUMNS = ["shop_city", "shop_category", CATEGORY, "name_2", "name_3", "type_code", "subtype_code"]
TARGET_LAGS = [f"{TARGET}_lag_{k}" for k in D.LAGS]
ENCODING_COLUMNS = [
    "date_avg_item_cnt_lag_1",
    "date_item_avg_item_cnt_lag_1", "date_item_avg_item_cnt_lag_2", "date_item_avg_item_cnt_lag_3",
    "date_shop_avg_item_cnt_lag_1", "date_shop_avg_item_cnt_lag_2", "date_shop_avg_item_cnt_lag_3",
    "date_cat_avg_item_cnt_lag_1", "date_shop_cat_avg_item_cnt_lag_1", "date_shop_subtype_avg_item_cnt_lag_1",
    "date_city_avg_item_cnt_lag_1", "date_item_city_avg_item_cnt_lag_1", "date_shop_item_avg_item_cnt_lag_1",
]
CALENDAR_COLUMNS = ["month", "days", "item_shop_first_sale", "item_first_sale"]
FEATURE_COLUMNS = [BLOCK, SHOP, ITEM, TARGET, *DIMENSION_COLUMNS, *TARGET_LAGS, *ENCODING_COLUMNS,
                   "delta_price_lag", "delta_revenue_lag_1", *CALENDAR_COLUMNS]
# Count lags and mean encodings: the columns zero-filled for modelling.
COUNT_LAG_COLUMNS = [c for c in FEATURE_COLUMNS if "_lag_" in c and "item_cnt" in c]
# The 29 model inputs of the dense table: everything but the key and the target.
MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c not in (BLOCK, SHOP, ITEM, TARGET)]


def calendar_columns(item_first: Column, pair_first: Column) -> dict:
    """Month, days and ages, from the item's and the pair's first block in the panel."""
    return {
        "month": month_of_year(BLOCK),
        "days": days_in_month(month_of_year(BLOCK)),
        "item_shop_first_sale": (F.col(BLOCK) - pair_first).cast("int"),
        "item_first_sale": (F.col(BLOCK) - item_first).cast("int"),
    }


def panel_calendar() -> dict:
    """``calendar_columns`` of a panel that knows its rows' months."""
    return calendar_columns(item_first(), pair_first())


def build_feature_table(enriched: DataFrame, facts: DataFrame, trend_last_block: int | None = None,
                        max_rows: int = D.BROADCAST_MAX_ROWS) -> DataFrame:
    """The feature table of a panel that is already stored, or of some months of it; nothing is filled.

    ``enriched`` is the stored panel with dimension codes; ``facts`` (see ``monthly_facts``)
    feed the price and revenue baselines (all history unless
    ``trend_last_block`` cuts them).
    """
    rollup = rollup_means(panel_sums(enriched))
    deltas = item_month_deltas(facts, trend_last_block).checkpoint(eager=True)
    deltas_side, _ = broadcast_if_small(deltas, max_rows)
    firsts_side, _ = broadcast_if_small(item_first_blocks(deltas).checkpoint(eager=True), max_rows)
    ratio = shop_revenue_ratio(facts, trend_last_block).checkpoint(eager=True)
    ratio_side, _ = broadcast_if_small(ratio, max_rows)

    p = attach_rollup(enriched.repartition(panel_partitions(enriched.sparkSession, enriched.count()), ITEM), rollup, max_rows)
    p = (p.join(deltas_side, on=[BLOCK, ITEM], how="left").join(firsts_side, on=ITEM, how="left")
         .join(ratio_side, on=[BLOCK, SHOP], how="left"))
    city_known = F.col("shop_city").isNotNull()
    # Item means are windows over (item, block[, city]); lags and ages share
    # one ordered window over (item, shop, block). All reuse the item exchange.
    p = p.withColumn("_m_item_city",
                     F.when(city_known, F.avg(TARGET).over(Window.partitionBy(ITEM, BLOCK, "shop_city"))))
    p = p.withColumn("_m_item", F.avg(TARGET).over(Window.partitionBy(ITEM, BLOCK)))
    lags = {f"{TARGET}_lag_{k}": (TARGET, k) for k in D.LAGS}
    lags.update({
        "date_avg_item_cnt_lag_1": ("_m_month", 1),
        **{f"date_item_avg_item_cnt_lag_{k}": ("_m_item", k) for k in D.LAGS},
        **{f"date_shop_avg_item_cnt_lag_{k}": ("_m_shop", k) for k in D.LAGS},
        "date_cat_avg_item_cnt_lag_1": ("_m_cat", 1),
        "date_shop_cat_avg_item_cnt_lag_1": ("_m_shop_cat", 1),
        "date_shop_subtype_avg_item_cnt_lag_1": ("_m_shop_subtype", 1),
        "date_city_avg_item_cnt_lag_1": ("_m_city", 1),
        "date_item_city_avg_item_cnt_lag_1": ("_m_item_city", 1),
        "date_shop_item_avg_item_cnt_lag_1": (TARGET, 1),
        "delta_revenue_lag_1": ("_revenue_ratio", 1),
    })
    lags.update(price_lag_columns(D.LAGS))
    p = with_exact_lags(p, lags)
    p = p.withColumn("delta_price_lag", price_trend(D.LAGS))
    # An item enters the panel in its first month with cleaned sales, or in the forecast month when it never sold.
    ages = calendar_columns(F.coalesce(F.col(FIRST_BLOCK), F.col(BLOCK)), running_first(BLOCK))
    return p.withColumns(ages).select(*FEATURE_COLUMNS)


def panel_features(panel: DataFrame, sums: DataFrame, max_rows: int = D.BROADCAST_MAX_ROWS) -> DataFrame:
    """The feature table, one row per row of a panel that knows its rows' earlier months and codes; nothing is filled.

    It is generated together with the panel: what depends on the item or the shop alone is known before the grid is
    made, and the means of shops and categories, which come from the panel's ``sums``, are broadcast. The panel is made once, and
    none of its rows is shuffled, sorted or stored in between.
    """
    shared = {"date_avg_item_cnt_lag_1": ("_m_month", 1),
              **{f"date_shop_avg_item_cnt_lag_{k}": ("_m_shop", k) for k in D.LAGS},
              "date_cat_avg_item_cnt_lag_1": ("_m_cat", 1), "date_shop_cat_avg_item_cnt_lag_1": ("_m_shop_cat", 1),
              "date_shop_subtype_avg_item_cnt_lag_1": ("_m_shop_subtype", 1), "date_city_avg_item_cnt_lag_1": ("_m_city", 1)}
    means = later(rollup_means(sums), (SHOP, CATEGORY), shared).checkpoint(eager=True)
    own = {**{f"{TARGET}_lag_{k}": target_lag(k) for k in D.LAGS},
           **{f"date_item_avg_item_cnt_lag_{k}": item_mean_lag(k) for k in D.LAGS},
           "date_item_city_avg_item_cnt_lag_1": item_group_mean_lag("shop_city", 1),
           "date_shop_item_avg_item_cnt_lag_1": target_lag(1),
           "delta_price_lag": panel_price_trend(), "delta_revenue_lag_1": revenue_trend(),
           **{name: if_item_existed(F.col(name), k) for name, (_, k) in shared.items()}}
    rows = attach_rollup(panel, means, max_rows).withColumns(own)
    return rows.withColumns(panel_calendar()).select(*FEATURE_COLUMNS)


def model_ready(features: DataFrame, warmup_last_block: int = D.WARMUP_LAST_BLOCK) -> DataFrame:
    """Cut the warm-up blocks and zero-fill the count lags and mean encodings."""
    return features.filter(F.col(BLOCK) > warmup_last_block).fillna(0.0, subset=COUNT_LAG_COLUMNS)


# Oracle in DuckDB SQL: lags written as self-joins, means as plain window averages.
def _feature_table_sql() -> str:
    from panelcast.operators.dimensions import CATEGORY_DIMENSION_SQL, ITEM_DIMENSION_SQL, SHOP_DIMENSION_SQL
    from panelcast.operators.panel import _PANEL_CTE

    lag_cols = []
    for k in D.LAGS:
        lag_cols.append(f"l{k}.item_cnt_month AS item_cnt_month_lag_{k}")
    enc = [
        "l1.m_month AS date_avg_item_cnt_lag_1",
        "l1.m_item AS date_item_avg_item_cnt_lag_1", "l2.m_item AS date_item_avg_item_cnt_lag_2",
        "l3.m_item AS date_item_avg_item_cnt_lag_3",
        "l1.m_shop AS date_shop_avg_item_cnt_lag_1", "l2.m_shop AS date_shop_avg_item_cnt_lag_2",
        "l3.m_shop AS date_shop_avg_item_cnt_lag_3",
        "l1.m_cat AS date_cat_avg_item_cnt_lag_1", "l1.m_shop_cat AS date_shop_cat_avg_item_cnt_lag_1",
        "l1.m_shop_subtype AS date_shop_subtype_avg_item_cnt_lag_1", "l1.m_city AS date_city_avg_item_cnt_lag_1",
        "l1.m_item_city AS date_item_city_avg_item_cnt_lag_1", "l1.item_cnt_month AS date_shop_item_avg_item_cnt_lag_1",
    ]
    deltas = []
    for k in D.LAGS:
        deltas.append(
            f"CASE WHEN l{k}.shop_id IS NOT NULL THEN "
            f"(pm{k}.s * pa.n - pa.s * pm{k}.n)::DOUBLE / NULLIF((pa.s * pm{k}.n)::DOUBLE, 0) END AS d{k}, "
            f"(pm{k}.s * pa.n - pa.s * pm{k}.n) = 0 AS z{k}")
    return _PANEL_CTE + f""",
shopd AS ({SHOP_DIMENSION_SQL}),
itemd AS ({ITEM_DIMENSION_SQL}),
catd AS ({CATEGORY_DIMENSION_SQL}),
e AS (SELECT p.*, s.shop_city, s.shop_category, i.item_category_id, i.name_2, i.name_3, c.type_code, c.subtype_code
      FROM panel p LEFT JOIN shopd s ON s.shop_id = p.shop_id LEFT JOIN itemd i ON i.item_id = p.item_id
      LEFT JOIN catd c ON c.item_category_id = i.item_category_id),
m AS (SELECT e.*,
        AVG(item_cnt_month) OVER (PARTITION BY date_block_num) AS m_month,
        AVG(item_cnt_month) OVER (PARTITION BY date_block_num, item_id) AS m_item,
        AVG(item_cnt_month) OVER (PARTITION BY date_block_num, shop_id) AS m_shop,
        CASE WHEN item_category_id IS NOT NULL THEN
          AVG(item_cnt_month) OVER (PARTITION BY date_block_num, item_category_id) END AS m_cat,
        CASE WHEN item_category_id IS NOT NULL THEN
          AVG(item_cnt_month) OVER (PARTITION BY date_block_num, shop_id, item_category_id) END AS m_shop_cat,
        CASE WHEN subtype_code IS NOT NULL THEN
          AVG(item_cnt_month) OVER (PARTITION BY date_block_num, shop_id, subtype_code) END AS m_shop_subtype,
        CASE WHEN shop_city IS NOT NULL THEN
          AVG(item_cnt_month) OVER (PARTITION BY date_block_num, shop_city) END AS m_city,
        CASE WHEN shop_city IS NOT NULL THEN
          AVG(item_cnt_month) OVER (PARTITION BY date_block_num, item_id, shop_city) END AS m_item_city,
        (date_block_num - MIN(date_block_num) OVER (PARTITION BY shop_id, item_id))::INT AS item_shop_first_sale,
        (date_block_num - MIN(date_block_num) OVER (PARTITION BY item_id))::INT AS item_first_sale
      FROM e),
pm AS (SELECT date_block_num, item_id, SUM(item_price::DECIMAL(14,2)) AS s, COUNT(*) AS n
       FROM clean WHERE date_block_num < 34 GROUP BY 1, 2),
pa AS (SELECT item_id, SUM(s) AS s, SUM(n) AS n FROM pm GROUP BY 1),
rm AS (SELECT date_block_num, shop_id, SUM(item_price * item_cnt_day) AS r FROM clean WHERE date_block_num < 34 GROUP BY 1, 2),
ra AS (SELECT shop_id, AVG(r) AS a FROM rm GROUP BY 1),
rr AS (SELECT rm.date_block_num, rm.shop_id, (rm.r - ra.a) / NULLIF(ra.a, 0) AS ratio
       FROM rm JOIN ra ON ra.shop_id = rm.shop_id),
j AS (
  SELECT m.*, {", ".join(lag_cols)}, {", ".join(enc)}, {", ".join(deltas)},
         CASE WHEN l1.shop_id IS NOT NULL THEN rr.ratio END AS delta_revenue_lag_1
  FROM m
  LEFT JOIN m l1 ON l1.shop_id = m.shop_id AND l1.item_id = m.item_id AND l1.date_block_num = m.date_block_num - 1
  LEFT JOIN m l2 ON l2.shop_id = m.shop_id AND l2.item_id = m.item_id AND l2.date_block_num = m.date_block_num - 2
  LEFT JOIN m l3 ON l3.shop_id = m.shop_id AND l3.item_id = m.item_id AND l3.date_block_num = m.date_block_num - 3
  LEFT JOIN pa ON pa.item_id = m.item_id
  LEFT JOIN pm pm1 ON pm1.item_id = m.item_id AND pm1.date_block_num = m.date_block_num - 1
  LEFT JOIN pm pm2 ON pm2.item_id = m.item_id AND pm2.date_block_num = m.date_block_num - 2
  LEFT JOIN pm pm3 ON pm3.item_id = m.item_id AND pm3.date_block_num = m.date_block_num - 3
  LEFT JOIN rr ON rr.shop_id = m.shop_id AND rr.date_block_num = m.date_block_num - 1)
SELECT date_block_num, shop_id, item_id, item_cnt_month, shop_city, shop_category, item_category_id, name_2, name_3,
       type_code, subtype_code, item_cnt_month_lag_1, item_cnt_month_lag_2, item_cnt_month_lag_3,
       {", ".join(e.split(" AS ")[1] for e in enc)},
       CASE WHEN d1 IS NULL THEN 0.0 WHEN NOT z1 THEN d1
            WHEN d2 IS NULL THEN 0.0 WHEN NOT z2 THEN d2
            WHEN d3 IS NULL THEN 0.0 WHEN NOT z3 THEN d3 ELSE 0.0 END AS delta_price_lag,
       delta_revenue_lag_1,
       (date_block_num % 12)::INT AS month,
       ([31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31])[(date_block_num % 12) + 1]::INT AS days,
       item_shop_first_sale, item_first_sale
FROM j
"""


FEATURE_TABLE_SQL = _feature_table_sql()

MODEL_READY_TABLE_SQL = "SELECT " + ", ".join(
    f"COALESCE({c}, 0.0) AS {c}" if c in COUNT_LAG_COLUMNS else c for c in FEATURE_COLUMNS
) + f" FROM ({FEATURE_TABLE_SQL}) WHERE date_block_num > {D.WARMUP_LAST_BLOCK}"


FEATURE_DRIFT_REPORT_SQL = feature_drift_sql(MODEL_READY_TABLE_SQL, [c for c in MODEL_FEATURES if c not in DIMENSION_COLUMNS],
                                             DIMENSION_COLUMNS, D.FORECAST_BLOCK)


def feature_subset_sql(columns) -> str:
    """Key plus ``columns`` of the feature table oracle."""
    return f"SELECT date_block_num, shop_id, item_id, {', '.join(columns)} FROM ({FEATURE_TABLE_SQL})"
