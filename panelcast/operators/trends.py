"""Price and revenue trend features.

Price: for k = 1, 2, 3 the item's relative deviation of its month-(b - k) mean
price from its all-history mean price, defined only when the pair has a panel
row at b - k. The first delta that is not exactly zero is chosen; a missing
delta ends the search with 0. Exactness is decided on decimal sums, so two
equal means never differ by floating-point rounding.

Revenue: the shop's relative deviation of its month revenue from its mean
monthly revenue, taken at b - 1 through the pair's own row.

Both baselines span all history by default, later months included, so they
look ahead; ``last_block`` restricts them to a cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import BLOCK, ITEM, SHOP
from panelcast.operators.panel import SHOP_RUN, if_item_existed

_SUM_TYPE = "decimal(24,2)"
FIRST_BLOCK = "_item_first_block"
_DELTA = "_price_delta"
_ZERO = "_price_delta_zero"
_TREND, _REACH = "_price_trend", "_price_trend_reach"
PRICE_DELTAS = (_DELTA, _ZERO)
# Columns of the monthly facts that the deltas are made from.
PRICE_SUMS = ("price_sum", "price_rows")


def item_month_deltas(facts: DataFrame, last_block: int | None = None) -> DataFrame:
    """(block, item, delta, exactly zero) for every item-month with cleaned sales.

    delta(b, i) = (m(b, i) - a(i)) / a(i), with m the month mean and a the
    mean over history (up to ``last_block`` when given). Means come from
    decimal sums and counts in ``facts`` (see ``monthly_facts``), and "exactly zero" compares
    sum_b * n_all = sum_all * n_b in decimals. The arithmetic runs on
    item-months, not on panel rows.
    """
    monthly = facts.where("price_rows > 0").groupBy(BLOCK, ITEM).agg(*[F.sum(c).alias(c) for c in PRICE_SUMS])
    return with_price_deltas(monthly, last_block).select(BLOCK, ITEM, *PRICE_DELTAS)


def with_price_deltas(item_months: DataFrame, last_block: int | None = None) -> DataFrame:
    """Rows per (block, item) with ``PRICE_SUMS`` replaced by the delta and its flag (see ``item_month_deltas``)."""
    in_base = F.lit(True) if last_block is None else F.col(BLOCK) <= last_block
    per_item = Window.partitionBy(ITEM)
    monthly = item_months.withColumns({"_s": F.col("price_sum").cast(_SUM_TYPE), "_n": F.col("price_rows")})
    monthly = monthly.withColumns({
        "_as": F.sum(F.when(in_base, F.col("_s"))).over(per_item),
        "_an": F.sum(F.when(in_base, F.col("_n"))).over(per_item).cast("decimal(20,0)"),
    })
    num = F.col("_s") * F.col("_an") - F.col("_as") * F.col("_n").cast("decimal(20,0)")
    den = F.col("_as") * F.col("_n").cast("decimal(20,0)")
    return monthly.withColumns({_DELTA: F.try_divide(num.cast("double"), den.cast("double")), _ZERO: num == 0}).drop(
        *PRICE_SUMS, "_s", "_n", "_as", "_an")


def item_first_blocks(deltas: DataFrame) -> DataFrame:
    """(item, first history block with cleaned sales)."""
    return deltas.groupBy(ITEM).agg(F.min(BLOCK).alias(FIRST_BLOCK))


def shifted_deltas(deltas: DataFrame, k: int) -> DataFrame:
    """Deltas moved k blocks later, renamed ``_d{k}``/``_z{k}``: joined on (block, item) they give d(b - k)."""
    return deltas.select((F.col(BLOCK) + k).alias(BLOCK), ITEM, F.col(_DELTA).alias(f"_d{k}"),
                         F.col(_ZERO).alias(f"_z{k}"))


def price_lag_columns(lags=D.LAGS) -> dict:
    """Exact-lag specifications for the deltas and flags (see ``with_exact_lags``)."""
    out = {}
    for k in lags:
        out[f"_d{k}"] = (_DELTA, k)
        out[f"_z{k}"] = (_ZERO, k)
    return out


def price_trend(lags=D.LAGS) -> Column:
    """The first delta that is not exactly zero; 0 when one is missing or all are zero.

    Reads the lagged columns named by ``price_lag_columns``.
    """
    expr = None
    for k in lags:
        d, z = F.col(f"_d{k}"), F.col(f"_z{k}")
        expr = (F.when(d.isNull(), F.lit(0.0)) if expr is None else expr.when(d.isNull(), F.lit(0.0))).when(~z, d)
    return expr.otherwise(F.lit(0.0))


def with_item_trend(items: DataFrame, lags=D.LAGS) -> DataFrame:
    """Replaces an item's earlier deltas (``_price_delta_<k>``) by the trend they give and how many blocks it looks back for it."""
    deltas = {f"{short}{k}": F.col(f"{name}_{k}") for short, name in (("_d", _DELTA), ("_z", _ZERO)) for k in lags}
    reach = F.lit(lags[-1])
    for k in reversed(lags[:-1]):
        reach = F.when(F.col(f"_d{k}").isNull() | ~F.col(f"_z{k}"), F.lit(k)).otherwise(reach)
    return items.withColumns(deltas).withColumns({_TREND: price_trend(lags), _REACH: reach}).drop(
        *deltas, *(f"{name}_{k}" for name in PRICE_DELTAS for k in lags))


def panel_price_trend() -> Column:
    """delta_price_lag: the item's trend, or 0 if the pair misses one of the months looked at (the item has them up to the last)."""
    return F.when(F.col(_REACH) <= F.col(SHOP_RUN), F.col(_TREND)).otherwise(F.lit(0.0))


def shop_revenue_ratio(facts: DataFrame, last_block: int | None = None) -> DataFrame:
    """(block, shop, _revenue_ratio): (revenue - mean revenue) / mean revenue, NULL for a zero mean.

    Bounded by blocks x shops.
    """
    month = facts.where("price_rows > 0").groupBy(BLOCK, SHOP).agg(F.sum("revenue").alias("_rev"))
    base = month if last_block is None else month.filter(F.col(BLOCK) <= last_block)
    avg = base.groupBy(SHOP).agg(F.avg("_rev").alias("_avg_rev"))
    return month.join(avg, on=SHOP, how="left").select(
        BLOCK, SHOP, F.try_divide(F.col("_rev") - F.col("_avg_rev"), F.col("_avg_rev")).alias("_revenue_ratio"))


def revenue_trend() -> Column:
    """delta_revenue_lag_1: the ratio at b - 1 through the pair's own row."""
    return if_item_existed(F.col("_revenue_ratio_1"), 1)
