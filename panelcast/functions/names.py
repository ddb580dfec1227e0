"""Attributes parsed from shop, category and item names, as native expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.functions.columns import as_col, deny_to_other, keep_or_other, recode

_SPACE = " "


def normalise(c, keep: str = D.NAME_KEEP_CLASS) -> Column:
    """Each maximal run of characters outside ``keep`` becomes one space."""
    return F.regexp_replace(as_col(c), f"[^{keep}]+", " ")


def token(c, n: int) -> Column:
    """The n-th (1-based) space-separated token; '' when there are fewer tokens."""
    return F.split_part(as_col(c), F.lit(_SPACE), F.lit(n))


def strip(c) -> Column:
    """Remove white space of every kind at both ends, no-break spaces included (Spark's trim removes spaces only)."""
    return F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")


def after_first(c, marker: str) -> Column:
    """Text after the first ``marker``; NULL when the marker is absent."""
    c = as_col(c)
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substring(c, pos + 1, F.length(c)))


# Shops -----------------------------------------------------------------------

def fixed_shop_name(name="shop_name", fixes: Mapping[str, str] = D.SHOP_NAME_FIXES) -> Column:
    return recode(name, fixes)


def shop_city(name="shop_name", fixes: Mapping[str, str] = D.SHOP_NAME_FIXES) -> Column:
    """First word of the (fixed) shop name without one leading '!'."""
    return F.regexp_replace(token(fixed_shop_name(name, fixes), 1), "^!", "")


def shop_category(name="shop_name", fixes: Mapping[str, str] = D.SHOP_NAME_FIXES,
                  venues=D.SHOP_VENUES) -> Column:
    """Second word of the shop name when it is a known venue type, else 'etc'."""
    return keep_or_other(token(fixed_shop_name(name, fixes), 2), venues)


# Categories ------------------------------------------------------------------

def category_type(name="item_category_name", renames=D.CATEGORY_TYPE_RENAMES,
                  allowed=D.CATEGORY_TYPES) -> Column:
    """First word of the category name, renamed, then kept only if allowed."""
    return keep_or_other(recode(token(name, 1), renames), allowed)


def category_subtype(name="item_category_name") -> Column:
    """Second hyphen-separated piece, stripped; the whole stripped name without a hyphen."""
    c = as_col(name)
    return strip(F.coalesce(F.get(F.split(c, "-"), 1), c))


# Items -----------------------------------------------------------------------
# Item parsing chains several "replace or keep" steps. Each step is its own
# column, so an intermediate result is computed once instead of being copied
# into every later branch of the expression tree.

def _steps(df: DataFrame, out: str, steps) -> DataFrame:
    """Apply ``steps`` (functions of the previous column) as successive temporary columns."""
    tmp = f"_{out}_step"
    for i, step in enumerate(steps):
        df = df.withColumn(tmp, step(F.col(tmp) if i else None))
    return df.withColumnRenamed(tmp, out)


def with_item_tags(df: DataFrame, name: str = "item_name", platform_tag: str = "name_2",
                   format_tag: str = "name_3") -> DataFrame:
    """Bracket and parenthesis tags.

    ``platform_tag``: everything after the first '[', normalised, lower-cased,
    last character dropped; ``format_tag``: everything after the first '(',
    normalised and lower-cased, not trimmed. '0' when the mark is absent.
    """
    df = _steps(df, platform_tag, [
        lambda _: F.coalesce(F.lower(normalise(after_first(name, "["))), F.lit(D.NO_TAG)),
        lambda t: F.when(t == D.NO_TAG, F.lit(D.NO_TAG)).otherwise(F.substring(t, F.lit(1), F.length(t) - 1)),
    ])
    return _steps(df, format_tag, [
        lambda _: F.coalesce(F.lower(normalise(after_first(name, "("))), F.lit(D.NO_TAG)),
    ])


def item_name_clean(name="item_name") -> Column:
    """Lower-case base name: text before the first '[' and '(', normalised and stripped."""
    lowered = F.lower(as_col(name))
    base = F.substring_index(F.substring_index(lowered, "[", 1), "(", 1)
    return F.trim(normalise(base))


def with_item_platform(df: DataFrame, tag: str = "name_2", out: str = "platform", aliases=D.PLATFORM_ALIASES,
                       folds=D.PLATFORM_FOLDS, denied=D.PLATFORM_DENY) -> DataFrame:
    """Canonical platform from the bracket tag.

    First token (or the first 8 characters after an 'xbox' token), aliases,
    empty to 'mac', spaces removed, look-alike spellings folded, deny-list to 'etc'.
    """
    t = F.col(tag)
    return _steps(df, out, [
        lambda _: F.when(token(t, 1) == "xbox", F.substring(t, 1, D.XBOX_PREFIX_LENGTH)).otherwise(token(t, 1)),
        lambda p: recode(p, aliases),
        lambda p: F.when(p == "", F.lit(D.EMPTY_PLATFORM)).otherwise(p),
        lambda p: F.replace(p, F.lit(" "), F.lit("")),
        lambda p: recode(p, folds),
        lambda p: deny_to_other(p, denied),
    ])
