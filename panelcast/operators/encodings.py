"""Lagged mean encodings of the monthly target.

m(b, g) is the mean clipped target over the panel rows of block b in group g.
A row at block b gets m(b - k, g) only through the pair's own row at b - k, so a
pair absent k months ago gets NULL even when the group had a mean. A NULL group
value gives NULL.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import BLOCK, CATEGORY, ITEM, SHOP, TARGET
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.panel import existed, item_group_mean_lag, item_mean_lag, target_lag

# Encodings of the feature table: output prefix, grouping columns besides the block, lags.
ENCODINGS = (
    ("date_avg_item_cnt", (), (1,)),
    ("date_item_avg_item_cnt", (ITEM,), (1, 2, 3)),
    ("date_shop_avg_item_cnt", (SHOP,), (1, 2, 3)),
    ("date_cat_avg_item_cnt", (CATEGORY,), (1,)),
    ("date_shop_cat_avg_item_cnt", (SHOP, CATEGORY), (1,)),
    ("date_shop_subtype_avg_item_cnt", (SHOP, "subtype_code"), (1,)),
    ("date_city_avg_item_cnt", ("shop_city",), (1,)),
    ("date_item_city_avg_item_cnt", (ITEM, "shop_city"), (1,)),
    ("date_shop_item_avg_item_cnt", (SHOP, ITEM), (1,)),
)

# Attributes that are functions of (shop, category): the rollup can carry them.
_ROLLUP_KEYS = (BLOCK, SHOP, CATEGORY, "subtype_code", "shop_city")


def _group_present(group) -> Column:
    return reduce(lambda a, b: a & b, [F.col(g).isNotNull() for g in group], F.lit(True))


def later(means: DataFrame, group, outputs: dict) -> DataFrame:
    """Rows per (block, group) moved to the blocks that look back at them: ``outputs`` maps a name to (column, k)."""
    back = sorted({k for _, k in outputs.values()})
    moved = means.withColumn("_k", F.explode(F.array(*map(F.lit, back)))).withColumn(BLOCK, F.col(BLOCK) + F.col("_k"))
    return moved.groupBy(BLOCK, *group).agg(*[F.max(F.when(F.col("_k") == k, F.col(c))).alias(out) for out, (c, k) in outputs.items()])


def grid_sums(source: DataFrame, shops: DataFrame, codes=()) -> DataFrame:
    """Sums (``_s``) and numbers (``_n``) of the targets of a panel's history, without making the panel.

    Every shop of a block meets every item of it, so the panel's rows are counted by its items, and only pairs that sold
    add to a sum. ``source`` are the rows that the panel is generated from, with the items' ``codes``; ``shops`` are the (block, shop)
    rows, whose other columns are kept. A group may have several rows, which its means add up.
    """
    met = source.select(BLOCK, ITEM, *codes).distinct().groupBy(BLOCK, *codes).agg(F.count(F.lit(1)).alias("_n"))
    sold = source.groupBy(BLOCK, SHOP, *codes).agg(F.sum(TARGET).alias("_s"))
    side = F.broadcast(shops)
    return (side.join(met, BLOCK).withColumn("_s", F.lit(0.0))
            .unionByName(sold.join(side, [BLOCK, SHOP]).withColumn("_n", F.lit(0).cast("long"))))


def lagged_mean_encoding(panel: DataFrame, sums: DataFrame, prefix: str, group, lags, max_rows: int = D.BROADCAST_MAX_ROWS) -> DataFrame:
    """Adds ``<prefix>_lag_<k>`` for each k, taken through the pair's own earlier rows.

    ``panel`` knows its rows' earlier months (see ``existed``). Means of groups that contain the item come from those;
    other groups are bounded by the dimension tables: their means come from the panel's ``sums`` (see ``grid_sums``) and are
    checked and broadcast.
    """
    group, names = tuple(group), {k: f"{prefix}_lag_{k}" for k in lags}
    if ITEM in group:
        others = [g for g in group if g != ITEM]
        # The mean over a single pair is its own target.
        lag = target_lag if others == [SHOP] else partial(item_group_mean_lag, *others) if others else item_mean_lag
        return panel.withColumns({name: lag(k) for k, name in names.items()})
    means = (sums.filter(_group_present(group)).groupBy(BLOCK, *group).agg((F.sum("_s") / F.sum("_n")).alias("_mean"))
             .checkpoint(eager=True))
    side, _ = broadcast_if_small(later(means, group, {name: ("_mean", k) for k, name in names.items()}), max_rows)
    return panel.join(side, on=[BLOCK, *group], how="left").withColumns(
        {name: F.when(existed(k), F.col(name)) for k, name in names.items()})


def panel_sums(enriched: DataFrame) -> DataFrame:
    """``grid_sums`` of a panel that is stored, or of some months of it."""
    return enriched.groupBy(*_ROLLUP_KEYS).agg(F.sum(TARGET).alias("_s"), F.count(F.lit(1)).alias("_n"))


def rollup_means(sums: DataFrame) -> DataFrame:
    """All dimension-bounded group means from one (block, shop, category) sum and count.

    One row per (block, shop, category) present in the panel, carrying the
    month, shop, category, shop-category, shop-subtype and city means. Its size
    is bounded by blocks x shops x categories, whatever the number of items,
    so the means are windows over this small checkpointed table.
    """
    base = sums.groupBy(*_ROLLUP_KEYS).agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n")).checkpoint(eager=True)

    def mean_over(group):
        w = Window.partitionBy(BLOCK, *group)
        return F.when(_group_present(group), F.sum("_s").over(w) / F.sum("_n").over(w))

    return base.select(BLOCK, SHOP, CATEGORY, *[
        mean_over(group).alias(name) for name, group in (
            ("_m_month", ()), ("_m_shop", (SHOP,)), ("_m_cat", (CATEGORY,)), ("_m_shop_cat", (SHOP, CATEGORY)),
            ("_m_shop_subtype", (SHOP, "subtype_code")), ("_m_city", ("shop_city",)))])


def attach_rollup(enriched: DataFrame, rollup: DataFrame, max_rows: int = D.BROADCAST_MAX_ROWS) -> DataFrame:
    """Join the rollup back on (block, shop, category), matching NULL categories too."""
    side, _ = broadcast_if_small(rollup, max_rows)
    r = side.alias("r")
    p = enriched.alias("p")
    cond = ((F.col("p." + BLOCK) == F.col("r." + BLOCK)) & (F.col("p." + SHOP) == F.col("r." + SHOP))
            & F.col("p." + CATEGORY).eqNullSafe(F.col("r." + CATEGORY)))
    means = [c for c in rollup.columns if c not in (BLOCK, SHOP, CATEGORY)]
    return p.join(r, on=cond, how="left").select("p.*", *[F.col("r." + c) for c in means])
