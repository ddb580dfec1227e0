"""The sparse lag dataset: one row per observed monthly key with raw price and
quantity lags, padded with synthetic zero rows up to a target zero share.

Monthly values come from the raw sales (no cleaning, no shop merging), so
returns net off and outliers stay.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import BLOCK, CATEGORY, COUNT, ITEM, PAIR, PRICE, REQUEST_ID, SHOP
from panelcast.functions.columns import clip
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.panel import with_exact_lags

LAG_COLUMNS = [c for k in D.LAGS for c in (f"item_shop_price_lag_{k}", f"item_shop_cnt_day_lag_{k}")]
COUNT_LAGS = [f"item_shop_cnt_day_lag_{k}" for k in D.LAGS]
SPARSE_COLUMNS = [BLOCK, SHOP, ITEM, *LAG_COLUMNS, CATEGORY, COUNT, "is_padding"]
SCORING_COLUMNS = [REQUEST_ID, SHOP, ITEM, *LAG_COLUMNS]
FIRST_LAG = COUNT_LAGS[0]
# Padding rows that one task draws.
DRAWS_PER_TASK = 1_000_000


def real_rows(monthly_raw: DataFrame, first: int = D.SPARSE_FIRST, last: int = D.SPARSE_LAST, lags=D.LAGS) -> DataFrame:
    """Observed keys with first <= block < last and their exact-k lags (NULL when absent).

    The scan is narrowed to blocks the lags can reach; the range filter stays
    above the window, since earlier months feed the lags.
    """
    src = monthly_raw.filter((F.col(BLOCK) >= first - max(lags)) & (F.col(BLOCK) < last))
    cols = {}
    for k in lags:
        cols[f"item_shop_price_lag_{k}"] = (PRICE, k)
        cols[f"item_shop_cnt_day_lag_{k}"] = (COUNT, k)
    return with_exact_lags(src, cols).filter(F.col(BLOCK) >= first).select(BLOCK, SHOP, ITEM, *cols, COUNT)


def is_zero_or_missing(c=FIRST_LAG) -> Column:
    return F.coalesce(F.col(c) == 0, F.lit(True))


def padding_count(n: int, z: int, share: float) -> int:
    """Rows to add so that zero-or-missing rows reach ``share``: trunc((p*N - Z) / (1 - p)), at least 0."""
    if not 0.0 <= share < 1.0:
        raise ValueError(f"zero share must lie in [0, 1), got {share}")
    exact = Fraction(str(share))
    return max(0, math.trunc((exact * n - z) / (1 - exact)))


def zero_counts(rows: DataFrame, c: str = FIRST_LAG) -> tuple[int, int]:
    """(N, Z): row count and rows whose ``c`` is 0 or NULL, in one aggregate."""
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(is_zero_or_missing(c).cast("long")).alias("z")).first()
    return int(r["n"]), int(r["z"] or 0)


def padding_rows(real: DataFrame, count: int, n: int, seed: int = D.PADDING_SEED, per_task: int = DRAWS_PER_TASK) -> DataFrame:
    """``count`` synthetic rows; shop and item drawn independently from the ``n`` real rows, weighted by frequency.

    Items are dealt to groups, which share the draws by the number of their real rows. Each group draws from its own items, so
    neither the real rows nor the draws are sorted or joined. Equal inputs and seed give equal rows, whatever the partitioning.
    """
    groups = count // per_task + 1
    items = (real.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_group", F.pmod(F.xxhash64(ITEM), F.lit(groups)).cast("int")).checkpoint(eager=True))
    sizes = items.groupBy("_group").agg(F.sum("_rows").alias("_rows")).orderBy("_group").collect()
    shares = np.random.default_rng(seed).multinomial(count, [row["_rows"] / n for row in sizes])
    draws = {row["_group"]: int(share) for row, share in zip(sizes, shares)}
    shops = real.groupBy(SHOP).count().orderBy(SHOP).collect()
    shop_ids, shop_share = [row[SHOP] for row in shops], np.array([row["count"] for row in shops]) / n

    def draw(key: tuple[pa.Scalar, ...], own: pa.Table) -> pa.Table:
        group = key[0].as_py()
        random = np.random.default_rng([seed, group])
        own = own.sort_by(ITEM)
        share = own["_rows"].to_numpy() / own["_rows"].to_numpy().sum()
        return pa.table({SHOP: pa.array(shop_ids, pa.int64()).take(pa.array(random.choice(len(shop_ids), draws[group], p=shop_share))),
                         ITEM: own[ITEM].take(pa.array(random.choice(len(share), draws[group], p=share)))})

    zero = F.lit(0.0)
    # As many tasks as groups: the items are few, their draws are not.
    return (items.repartition(groups, "_group").groupBy("_group").applyInArrow(draw, f"{SHOP} long, {ITEM} long")
            .select(F.lit(None).cast("int").alias(BLOCK), SHOP, ITEM, *[zero.alias(c) for c in LAG_COLUMNS], zero.alias(COUNT)))


def pad_zero_examples(real: DataFrame, share: float = D.ZERO_SHARE, seed: int = D.PADDING_SEED,
                      counts: tuple[int, int] | None = None) -> tuple[DataFrame, int]:
    """Real rows flagged ``is_padding`` false plus the padding rows; returns (rows, padding count)."""
    n, z = counts or zero_counts(real)
    k = padding_count(n, z, share)
    flagged = real.withColumn("is_padding", F.lit(False))
    if k == 0:
        return flagged, 0
    return flagged.unionByName(padding_rows(real, k, n, seed).withColumn("is_padding", F.lit(True))), k


def with_category(rows: DataFrame, items: DataFrame) -> DataFrame:
    cats, _ = broadcast_if_small(items.select(ITEM, CATEGORY).distinct())
    return rows.join(cats, on=ITEM, how="left")


def sparse_dataset(monthly_raw: DataFrame, items: DataFrame, first: int = D.SPARSE_FIRST, last: int = D.SPARSE_LAST,
                   share: float = D.ZERO_SHARE, seed: int = D.PADDING_SEED) -> tuple[DataFrame, int, int]:
    """(dataset, real row count, padding row count); real rows are checkpointed before counting."""
    real = real_rows(monthly_raw, first, last).checkpoint(eager=True)
    counts = zero_counts(real)
    padded, k = pad_zero_examples(real, share, seed, counts)
    return with_category(padded, items).select(*SPARSE_COLUMNS), counts[0], k


def scoring_set(monthly_raw: DataFrame, requests: DataFrame, forecast_block: int = D.FORECAST_BLOCK,
                lags=D.LAGS) -> DataFrame:
    """Each request with its pair's raw price and quantity 1, 2 and 3 months before the forecast block.

    The lag months are pivoted into one row per pair, then joined once.
    """
    months = [forecast_block - k for k in lags]
    pivoted = (monthly_raw.filter(F.col(BLOCK).isin(months))
               .withColumn("_k", F.lit(forecast_block) - F.col(BLOCK))
               .groupBy(*PAIR).pivot("_k", list(lags))
               .agg(F.max(PRICE).alias("p"), F.max(COUNT).alias("c")))
    renamed = pivoted.select(*PAIR, *[F.col(f"{k}_{x}").alias(f"item_shop_{name}_lag_{k}")
                                      for k in lags for x, name in (("p", "price"), ("c", "cnt_day"))])
    return requests.join(renamed, on=list(PAIR), how="left").select(*SCORING_COLUMNS)


def zero_share_row(rows: DataFrame, name: str, c: str = FIRST_LAG) -> DataFrame:
    return rows.agg(
        F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"),
        F.avg(is_zero_or_missing(c).cast("double")).alias("zero_share"),
        F.avg(F.coalesce(F.col(c) == 0, F.lit(False)).cast("double")).alias("exact_zero_share"))


def assemble_features(rows: DataFrame, feature_cols=COUNT_LAGS, label: str = COUNT) -> DataFrame:
    """Array of the quantity lags (NULL as 0, unclipped) and the label clipped to [0, 20]."""
    return rows.select(BLOCK, SHOP, ITEM,
                       F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in feature_cols]).alias("features"),
                       clip(label).alias("label"))


# Oracles in DuckDB SQL over the raw tables (real rows; padding is random).
_MONTHLY_RAW_CTE = """
WITH monthly AS (
  SELECT date_block_num, shop_id, item_id,
         AVG(CASE WHEN isnan(item_price) THEN NULL ELSE item_price END) AS p,
         COALESCE(SUM(CASE WHEN isnan(item_cnt_day) THEN NULL ELSE item_cnt_day END), 0.0) AS c
  FROM sales_train GROUP BY 1, 2, 3)
"""
SPARSE_REAL_ROWS_SQL = _MONTHLY_RAW_CTE + """
SELECT m.date_block_num, m.shop_id, m.item_id,
       l1.p AS item_shop_price_lag_1, l1.c AS item_shop_cnt_day_lag_1,
       l2.p AS item_shop_price_lag_2, l2.c AS item_shop_cnt_day_lag_2,
       l3.p AS item_shop_price_lag_3, l3.c AS item_shop_cnt_day_lag_3,
       (SELECT MAX(i.item_category_id) FROM item_catalog i WHERE i.item_id = m.item_id) AS item_category_id,
       m.c AS item_cnt_day, false AS is_padding
FROM monthly m
LEFT JOIN monthly l1 ON l1.shop_id = m.shop_id AND l1.item_id = m.item_id AND l1.date_block_num = m.date_block_num - 1
LEFT JOIN monthly l2 ON l2.shop_id = m.shop_id AND l2.item_id = m.item_id AND l2.date_block_num = m.date_block_num - 2
LEFT JOIN monthly l3 ON l3.shop_id = m.shop_id AND l3.item_id = m.item_id AND l3.date_block_num = m.date_block_num - 3
WHERE m.date_block_num >= 3 AND m.date_block_num < 34
"""
SPARSE_SCORING_SET_SQL = _MONTHLY_RAW_CTE + """
SELECT r.ID, r.shop_id, r.item_id,
       l1.p AS item_shop_price_lag_1, l1.c AS item_shop_cnt_day_lag_1,
       l2.p AS item_shop_price_lag_2, l2.c AS item_shop_cnt_day_lag_2,
       l3.p AS item_shop_price_lag_3, l3.c AS item_shop_cnt_day_lag_3
FROM forecast_requests r
LEFT JOIN monthly l1 ON l1.shop_id = r.shop_id AND l1.item_id = r.item_id AND l1.date_block_num = 33
LEFT JOIN monthly l2 ON l2.shop_id = r.shop_id AND l2.item_id = r.item_id AND l2.date_block_num = 32
LEFT JOIN monthly l3 ON l3.shop_id = r.shop_id AND l3.item_id = r.item_id AND l3.date_block_num = 31
"""
ZERO_SHARE_SQL = f"""
WITH s AS ({SPARSE_REAL_ROWS_SQL}), q AS ({SPARSE_SCORING_SET_SQL})
SELECT 'sparse' AS dataset, COUNT(*) AS rows,
       AVG(CASE WHEN COALESCE(item_shop_cnt_day_lag_1, 0) = 0 THEN 1.0 ELSE 0.0 END) AS zero_share,
       AVG(CASE WHEN item_shop_cnt_day_lag_1 = 0 THEN 1.0 ELSE 0.0 END) AS exact_zero_share FROM s
UNION ALL
SELECT 'scoring', COUNT(*),
       AVG(CASE WHEN COALESCE(item_shop_cnt_day_lag_1, 0) = 0 THEN 1.0 ELSE 0.0 END),
       AVG(CASE WHEN item_shop_cnt_day_lag_1 = 0 THEN 1.0 ELSE 0.0 END) FROM q
"""
ASSEMBLE_FEATURES_SQL = f"""
SELECT date_block_num, shop_id, item_id,
       [COALESCE(item_shop_cnt_day_lag_1, 0.0), COALESCE(item_shop_cnt_day_lag_2, 0.0),
        COALESCE(item_shop_cnt_day_lag_3, 0.0)] AS features,
       LEAST(GREATEST(item_cnt_day, 0.0), 20.0) AS label
FROM ({SPARSE_REAL_ROWS_SQL})
"""
