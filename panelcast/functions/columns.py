"""Numeric and lookup column expressions, all native Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast import defaults as D


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so missing values have one representation."""
    return F.nanvl(as_col(c), F.lit(None).cast("double"))


def clip(c, lower: float = D.CLIP_LOWER, upper: float = D.CLIP_UPPER) -> Column:
    """Clamp to [lower, upper]; NULL stays NULL (fill before clipping).

    ``least``/``greatest`` skip NULLs and would turn a NULL into a bound.
    """
    c = as_col(c)
    return F.when(c < lower, F.lit(float(lower))).when(c > upper, F.lit(float(upper))).otherwise(c)


def zero_below(c, threshold: float = D.RETURN_BELOW) -> Column:
    """Values below ``threshold`` become 0 (returns and fractional counts)."""
    c = as_col(c)
    return F.when(c < threshold, F.lit(0.0)).otherwise(c)


def recode(c, mapping: Mapping, otherwise=None) -> Column:
    """Replace exact values by their mapped value; other values pass (or take ``otherwise``)."""
    c = as_col(c)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new)))
    fallback = c if otherwise is None else otherwise
    return fallback if expr is None else expr.otherwise(fallback)


def keep_or_other(c, allowed, other: str = D.OTHER) -> Column:
    """Values outside the allow-list become ``other``."""
    c = as_col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(other))


def deny_to_other(c, denied, other: str = D.OTHER) -> Column:
    """Values inside the deny-list become ``other``."""
    c = as_col(c)
    return F.when(c.isin(list(denied)), F.lit(other)).otherwise(c)


def merge_shops(c, merges: Mapping[int, int] = D.SHOP_MERGES) -> Column:
    """Duplicate shop ids replaced by the id of the shop they merge into."""
    return recode(c, merges).cast("bigint")


def revenue(price="item_price", count="item_cnt_day") -> Column:
    return as_col(price) * as_col(count)


def month_of_year(block="date_block_num") -> Column:
    """Calendar month of a block, 0 = January (block 0 is a January)."""
    return F.pmod(as_col(block), F.lit(12)).cast("int")


def days_in_month(month, days=D.DAYS_IN_MONTH) -> Column:
    """Length of a calendar month from the fixed table (February has 28 days)."""
    return F.get(F.array(*[F.lit(int(d)) for d in days]), as_col(month)).cast("int")
