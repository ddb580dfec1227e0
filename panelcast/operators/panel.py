"""The dense month x shop x item panel and the lags taken along it.

For every block the grid crosses the shops and the items that have a cleaned
row in that block, so a pair's history has gaps. The grid is generated from one
row per (block, item) carrying a map of that item's shop totals, joined with
the small per-block shop list: the wide grid is never shuffled, neither to get
its target nor to get its lags. A pair has a row in a history month exactly when
its item and its shop both have one, so what a pair did k months earlier follows
from what its item and its shop did, and both are known before the grid is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import BLOCK, COUNT, ITEM, KEY, PAIR, SHOP, TARGET
from panelcast.functions.columns import clip
from panelcast.operators.aggregates import monthly_sales
from panelcast.operators.clean import CLEAN_REQUESTS_SQL, CLEAN_SALES_SQL
from panelcast.operators.joins import broadcast_if_small

_SOLD = "_shop_totals"
ITEM_TOTAL, GROUP_TOTALS = "_item_total", "_group_totals"
_SHOPS, _GROUP_SHOPS = "_shops", "_group_shops"
SHOP_RUN = "_shop_run"
_ITEM_BLOCKS, _SHOP_BLOCKS, _ITEM_FIRST = "_item_blocks", "_shop_blocks", "_item_first"
_SALT = "_salt"


def shop_months(monthly: DataFrame) -> DataFrame:
    """Distinct (block, shop) with a cleaned row: bounded by blocks x shops."""
    return monthly.select(BLOCK, SHOP).distinct()


def grid_rows(monthly: DataFrame, distinct=F.countDistinct) -> int:
    """Rows of the grid, known from the shops and items of each month before it is built.

    With ``F.approx_count_distinct`` the number is a close guess, which needs no shuffle.
    """
    sizes = monthly.groupBy(BLOCK).agg((distinct(SHOP) * distinct(ITEM)).alias("rows"))
    return sizes.agg(F.sum("rows")).first()[0] or 0


def panel_partitions(spark: SparkSession, rows: int, per_task: int = D.PANEL_ROWS_PER_TASK) -> int:
    """Partitions for ``rows`` panel rows: ``per_task`` in each, and work for every core.

    Adaptive execution would go by the rows that generate the grid, of which there are far fewer.
    """
    return max(-(-rows // per_task), int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def panel_source(monthly: DataFrame, cleaned_requests: DataFrame, forecast_block: int = D.FORECAST_BLOCK) -> DataFrame:
    """The rows that the panel is generated from: clipped totals of the history and the requested pairs of the forecast block."""
    history = monthly.filter(F.col(BLOCK) < forecast_block).withColumn(TARGET, clip(F.coalesce(F.col(TARGET), F.lit(0.0))))
    return history.unionByName(forecast_rows(cleaned_requests, forecast_block), allowMissingColumns=True)


def item_months(source: DataFrame, sums=(), group: str | None = None) -> DataFrame:
    """One row per (block, item) with the map shop -> target, the sum of all targets and those of the columns ``sums``.

    With ``group``, a column that each shop has one value of, also the map group -> sum of targets. A map holds at most
    one entry per shop active in the block. The rows are hash-partitioned by the size of the grid that they generate, and
    by the item alone, so windows along an item's months need no further exchange.
    """
    parts = panel_partitions(source.sparkSession, grid_rows(source, F.approx_count_distinct))
    dealt = source.repartition(parts, ITEM)
    inner = dealt.groupBy(BLOCK, ITEM, *([group] if group else [])).agg(
        F.collect_list(F.struct(F.col(SHOP), F.col(TARGET))).alias(_SOLD), F.sum(TARGET).alias(ITEM_TOTAL),
        *[F.sum(c).alias(c) for c in sums])
    if group is None:
        return inner.withColumn(_SOLD, F.map_from_entries(_SOLD))
    known = F.when(F.col(group).isNotNull(), F.struct(F.col(group), F.col(ITEM_TOTAL)))
    return inner.groupBy(BLOCK, ITEM).agg(
        F.map_from_entries(F.flatten(F.collect_list(_SOLD))).alias(_SOLD), F.map_from_entries(F.collect_list(known)).alias(GROUP_TOTALS),
        F.sum(ITEM_TOTAL).alias(ITEM_TOTAL), *[F.sum(c).alias(c) for c in sums])


def _cross_per_block(items: DataFrame, shops: DataFrame, max_rows: int, salt_buckets: int) -> DataFrame:
    """Pair every item row of a block with every shop of that block.

    The shop side is broadcast when its checked size allows; otherwise both
    sides are salted so the product spreads over blocks x buckets tasks.
    """
    side, small = broadcast_if_small(shops, max_rows)
    if small:
        return items.join(side, on=BLOCK, how="inner")
    salted_items = items.withColumn(_SALT, F.pmod(F.xxhash64(ITEM), F.lit(salt_buckets)))
    salted_shops = shops.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_items.join(salted_shops, on=[BLOCK, _SALT], how="inner").drop(_SALT)


def period_grid(monthly: DataFrame, max_rows: int = D.BROADCAST_MAX_ROWS, salt_buckets: int = 64) -> DataFrame:
    """(block, shop, item) for every shop and item active in the block. ``monthly`` is read several times and best stored."""
    parts = panel_partitions(monthly.sparkSession, grid_rows(monthly))
    items = monthly.select(BLOCK, ITEM).repartition(parts, BLOCK, ITEM).distinct()
    return _cross_per_block(items, shop_months(monthly), max_rows, salt_buckets).select(*KEY)


def forecast_rows(cleaned_requests: DataFrame, block: int = D.FORECAST_BLOCK) -> DataFrame:
    """Distinct requested pairs as rows of the forecast block with target 0."""
    return (cleaned_requests.select(*PAIR).distinct()
            .select(F.lit(block).cast("int").alias(BLOCK), SHOP, ITEM, F.lit(0.0).alias(TARGET)))


def panel_rows(items: DataFrame, shops: DataFrame, forecast_block: int = D.FORECAST_BLOCK, max_rows: int = D.BROADCAST_MAX_ROWS,
               salt_buckets: int = 64) -> DataFrame:
    """The panel: every item of a block (see ``item_months``) with every shop of it, and all columns of both.

    The forecast block has the requested pairs only.
    """
    sold = F.col(_SOLD)[F.col(SHOP)]
    crossed = _cross_per_block(items, shops, max_rows, salt_buckets)
    return (crossed.where((F.col(BLOCK) < forecast_block) | sold.isNotNull())
            .withColumn(TARGET, F.coalesce(sold, F.lit(0.0))))


def full_panel(monthly: DataFrame, cleaned_requests: DataFrame, forecast_block: int = D.FORECAST_BLOCK,
               max_rows: int = D.BROADCAST_MAX_ROWS) -> DataFrame:
    """Dense history of clipped ``monthly`` totals plus the forecast block's requested pairs."""
    source = panel_source(monthly, cleaned_requests, forecast_block)
    return panel_rows(item_months(source), shop_months(source), forecast_block, max_rows).select(*KEY, TARGET)


def shops_with_history(shops: DataFrame, lags=D.LAGS, values=(), group: str | None = None) -> DataFrame:
    """(block, shop) rows with what ``with_history`` needs of the shop's earlier months.

    ``values`` are columns of ``shops`` to be known from each earlier month, as ``<column>_<k>``; so are the number of
    shops in the block and, with ``group``, in the block and group. ``SHOP_RUN`` is for how many of the blocks looked back
    at, from the latest on, the shop has rows.
    """
    counts = {_SHOPS: F.count(F.lit(1)).over(Window.partitionBy(BLOCK))}
    if group:
        counts[_GROUP_SHOPS] = F.count(F.lit(1)).over(Window.partitionBy(BLOCK, group))
    counted = shops.withColumns(counts).withColumn(_SHOP_BLOCKS, F.collect_set(BLOCK).over(Window.partitionBy(SHOP)))
    known = with_exact_lags(counted, {f"{c}_{k}": (c, k) for c in (*counts, *values) for k in lags}, (SHOP,))
    run = F.lit(len(lags))
    for n, k in reversed(list(enumerate(lags))):
        run = F.when(F.col(f"{_SHOPS}_{k}").isNull(), F.lit(n)).otherwise(run)
    return known.withColumn(SHOP_RUN, run).drop(*counts, *values)


def items_with_history(items: DataFrame, lags=D.LAGS, values=()) -> DataFrame:
    """``item_months`` rows with what ``with_history`` needs of the item's earlier months, and ``values`` as ``<column>_<k>``."""
    totals = [c for c in (_SOLD, ITEM_TOTAL, GROUP_TOTALS) if c in items.columns]
    return with_exact_lags(items, {f"{c}_{k}": (c, k) for c in (*totals, *values) for k in lags}, (ITEM,)).drop(
        *(c for c in (*totals, *values) if c != _SOLD))


def with_item_blocks(items: DataFrame) -> DataFrame:
    """Adds the blocks in which the item has rows, for its age and its pairs' ages.

    Taken last, this window also keeps the code that makes the items apart from the code that makes the panel rows, which
    would be too long to be compiled to machine code together.
    """
    item = Window.partitionBy(ITEM)
    return items.withColumns({_ITEM_BLOCKS: F.collect_set(BLOCK).over(item), _ITEM_FIRST: F.min(BLOCK).over(item)})


def existed(k: int) -> Column:
    """Whether a panel row's pair has a row exactly ``k`` blocks earlier: its item and its shop both have one."""
    return F.col(f"{ITEM_TOTAL}_{k}").isNotNull() & F.col(f"{_SHOPS}_{k}").isNotNull()


def if_item_existed(value, k: int) -> Column:
    """``value``, which is NULL without the shop's row ``k`` blocks earlier, where the pair has a row then."""
    return F.when(F.col(f"{ITEM_TOTAL}_{k}").isNotNull(), value)


def target_lag(k: int) -> Column:
    """The pair's target exactly ``k`` blocks earlier, NULL without a row there."""
    return F.when(existed(k), F.coalesce(F.col(f"{_SOLD}_{k}")[F.col(SHOP)], F.lit(0.0)))


def item_mean_lag(k: int) -> Column:
    """The item's mean target over all shops ``k`` blocks earlier, through the pair's own row."""
    return F.col(f"{ITEM_TOTAL}_{k}") / F.col(f"{_SHOPS}_{k}")


def item_group_mean_lag(group: str, k: int) -> Column:
    """The item's mean target over the shops of the row's ``group`` ``k`` blocks earlier, through the pair's own row."""
    total = F.coalesce(F.col(f"{GROUP_TOTALS}_{k}")[F.col(group)], F.lit(0.0))
    return F.when(existed(k) & F.col(group).isNotNull(), total / F.col(f"{_GROUP_SHOPS}_{k}"))


def item_first() -> Column:
    """The item's first block in the panel."""
    return F.col(_ITEM_FIRST)


def pair_first() -> Column:
    """The pair's first block in the panel: the first that its item and its shop share."""
    shared = F.array_min(F.array_intersect(_ITEM_BLOCKS, _SHOP_BLOCKS))
    return F.when(F.array_contains(_SHOP_BLOCKS, item_first()), item_first()).otherwise(shared)


def grid_size_per_month(cleaned_sales: DataFrame) -> DataFrame:
    """Rows the grid will have per block, known before building it."""
    monthly = monthly_sales(cleaned_sales)
    return monthly.groupBy(BLOCK).agg(
        F.countDistinct(SHOP).alias("shops"),
        F.countDistinct(ITEM).alias("items"),
        F.count(F.when(F.col(TARGET) > 0, True)).alias("nonzero_cells"),
    ).select(BLOCK, "shops", "items", (F.col("shops") * F.col("items")).alias("grid_rows"), "nonzero_cells")


# Lags ------------------------------------------------------------------------

def pair_window(pair=PAIR, period: str = BLOCK):
    """Rows of one pair in period order.

    Partitioned item first, so the sort (item, shop, block) also serves
    windows partitioned by the item alone.
    """
    return Window.partitionBy(*reversed(pair)).orderBy(period)


def exact_lag(c, k: int, pair=PAIR, period: str = BLOCK) -> Column:
    """Value of the pair's row exactly ``k`` periods earlier, NULL when that row is absent.

    A range frame of width one; unlike ``lag`` it does not skip over gaps.
    The key is unique, so the frame holds at most one row.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.max(col).over(pair_window(pair, period).rangeBetween(-k, -k))


def add_lags(df: DataFrame, column: str, lags=D.LAGS, pair=PAIR, period: str = BLOCK) -> DataFrame:
    """Adds ``<column>_lag_<k>`` for each k."""
    return with_exact_lags(df, {f"{column}_lag_{k}": (column, k) for k in lags}, pair, period)


_PREV = "_prev"


def with_exact_lags(df: DataFrame, outputs: dict, pair=PAIR, period: str = BLOCK, exists: dict | None = None) -> DataFrame:
    """Adds exact-period lags in one window pass.

    ``outputs`` maps an output name to (source column, k); ``exists`` maps an
    output name to k for a flag that the row k periods back exists. Periods
    strictly increase within a pair, so the row exactly k periods back, if
    any, is one of the previous k rows: the previous rows' values are fetched
    with offset frames (one per distance) and the one whose period equals
    period - k is taken. This equals a one-row range frame but uses cheap
    offset frames. Each value is fetched on its own, so lags that a query
    doesn't use cost it nothing.
    """
    exists = exists or {}
    depth = max([k for _, k in outputs.values()] + list(exists.values()) + [1])
    w = pair_window(pair, period)

    def prev(c, j):
        return f"{_PREV}{j}_{c}"

    # A pair of the same column and distance is fetched once, whichever lags it serves.
    needed = {(c, j) for c, k in outputs.values() for j in range(1, k + 1)} | {(period, j) for j in range(1, depth + 1)}
    fetched = {prev(c, j): F.lag(c, j).over(w) for c, j in sorted(needed)}
    df = df.withColumns(fetched)
    target = F.col(period)

    def hit(j, k):
        return F.col(prev(period, j)) == target - k

    cols = {}
    for out, (c, k) in outputs.items():
        expr = None
        for j in range(1, k + 1):
            expr = F.when(hit(j, k), F.col(prev(c, j))) if expr is None else expr.when(hit(j, k), F.col(prev(c, j)))
        cols[out] = expr
    for out, k in exists.items():
        flag = F.lit(False)
        for j in range(1, k + 1):
            flag = flag | F.coalesce(hit(j, k), F.lit(False))
        cols[out] = flag
    return df.withColumns(cols).drop(*fetched)


def running_first(period: str = BLOCK, pair=PAIR) -> Column:
    """The pair's first period, as a running minimum over the ordered pair window
    (same window as the lags, so it needs no extra sort)."""
    return F.min(period).over(pair_window(pair, period).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def exact_lead(c, k: int, pair=PAIR, period: str = BLOCK) -> Column:
    """Value of the pair's row exactly ``k`` periods later, NULL when absent."""
    col = F.col(c) if isinstance(c, str) else c
    return F.max(col).over(pair_window(pair, period).rangeBetween(k, k))


def next_period_join(monthly: DataFrame, keys=PAIR, value: str = TARGET) -> DataFrame:
    """Each row with the same keys' value one block later (NULL when absent).

    Written as a one-row range frame: a single exchange on the keys instead of
    a self-join that shuffles both copies.
    """
    return monthly.select(BLOCK, *keys, value, exact_lead(value, 1, keys).alias(f"next_{value}"))


# Oracles in DuckDB SQL over the raw tables.
_PANEL_CTE = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
     requests AS ({CLEAN_REQUESTS_SQL}),
     monthly AS (SELECT date_block_num, shop_id, item_id, SUM(item_cnt_day) AS s
                 FROM clean WHERE date_block_num < 34 GROUP BY 1, 2, 3),
     active_shops AS (SELECT DISTINCT date_block_num, shop_id FROM monthly),
     active_items AS (SELECT DISTINCT date_block_num, item_id FROM monthly),
     grid AS (SELECT s.date_block_num, s.shop_id, i.item_id
              FROM active_shops s JOIN active_items i ON s.date_block_num = i.date_block_num),
     panel AS (
       SELECT g.date_block_num, g.shop_id, g.item_id,
              LEAST(GREATEST(COALESCE(m.s, 0.0), 0.0), 20.0) AS item_cnt_month
       FROM grid g LEFT JOIN monthly m
         ON g.date_block_num = m.date_block_num AND g.shop_id = m.shop_id AND g.item_id = m.item_id
       UNION ALL
       SELECT DISTINCT 34 AS date_block_num, shop_id, item_id, 0.0 AS item_cnt_month FROM requests)
"""

PERIOD_GRID_SQL = _PANEL_CTE + "SELECT date_block_num, shop_id, item_id FROM grid"

FULL_PANEL_SQL = _PANEL_CTE + "SELECT date_block_num, shop_id, item_id, item_cnt_month FROM panel"

PANEL_PREVIEW_SQL = FULL_PANEL_SQL + " ORDER BY 1, 2, 3 LIMIT 5"

PANEL_TARGET_LAGS_SQL = _PANEL_CTE + """
SELECT p.date_block_num, p.shop_id, p.item_id,
       l1.item_cnt_month AS item_cnt_month_lag_1,
       l2.item_cnt_month AS item_cnt_month_lag_2,
       l3.item_cnt_month AS item_cnt_month_lag_3
FROM panel p
LEFT JOIN panel l1 ON l1.shop_id = p.shop_id AND l1.item_id = p.item_id AND l1.date_block_num = p.date_block_num - 1
LEFT JOIN panel l2 ON l2.shop_id = p.shop_id AND l2.item_id = p.item_id AND l2.date_block_num = p.date_block_num - 2
LEFT JOIN panel l3 ON l3.shop_id = p.shop_id AND l3.item_id = p.item_id AND l3.date_block_num = p.date_block_num - 3
"""

GRID_SIZE_PER_MONTH_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
     monthly AS (SELECT date_block_num, shop_id, item_id, SUM(item_cnt_day) AS s FROM clean GROUP BY 1, 2, 3)
SELECT date_block_num, COUNT(DISTINCT shop_id)::BIGINT AS shops, COUNT(DISTINCT item_id)::BIGINT AS items,
       (COUNT(DISTINCT shop_id) * COUNT(DISTINCT item_id))::BIGINT AS grid_rows,
       COUNT(*) FILTER (WHERE s > 0)::BIGINT AS nonzero_cells
FROM monthly GROUP BY 1
"""

NEXT_PERIOD_JOIN_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
     monthly AS (SELECT date_block_num, shop_id, item_id, SUM(item_cnt_day) AS item_cnt_month FROM clean GROUP BY 1, 2, 3)
SELECT a.date_block_num, a.shop_id, a.item_id, a.item_cnt_month, b.item_cnt_month AS next_item_cnt_month
FROM monthly a LEFT JOIN monthly b
  ON b.date_block_num = a.date_block_num + 1 AND b.shop_id = a.shop_id AND b.item_id = a.item_id
"""
