"""Stage builders shared by the jobs: cleaned inputs, dimensions, stored panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import BLOCK, CATEGORY, KEY, SHOP, TARGET
from panelcast.operators import aggregates as A
from panelcast.operators import clean as C
from panelcast.operators import dimensions as DIM
from panelcast.operators import panel as P
from panelcast.operators.encodings import grid_sums
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.panel import full_panel
from panelcast.operators.trends import PRICE_DELTAS, PRICE_SUMS, shop_revenue_ratio, with_item_trend, with_price_deltas
from panelcast.plans.features import panel_features
from panelcast.sources import tables as TB
from panelcast.sources.sinks import stage_write


def cleaned_sales(spark: SparkSession, data_dir: str, last_block: int | None = None) -> DataFrame:
    sales = TB.read_sales(spark, data_dir)
    if last_block is not None:
        sales = sales.filter(F.col(BLOCK) <= last_block)
    return C.clean_sales(sales)


def history_end(spark: SparkSession, data_dir: str) -> int:
    """The latest month in the sales; the forecast month follows it."""
    latest = TB.read_table(spark, data_dir, "sales").agg(F.max(BLOCK)).first()[0]
    return D.LAST_HISTORY_BLOCK if latest is None else latest


def cleaned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_requests(TB.read_requests(spark, data_dir))


def shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop rows; rows equal in shop_id are copies, so exact copies collapse."""
    return TB.read_shops(spark, data_dir).distinct()


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_categories(spark, data_dir).distinct()


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_items(spark, data_dir).distinct()


def dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(shop, item, category) dimension tables, checkpointed."""
    return (DIM.shop_dimension(shops(spark, data_dir)).checkpoint(eager=True),
            DIM.item_dimension(items(spark, data_dir)).checkpoint(eager=True),
            DIM.category_dimension(categories(spark, data_dir)).checkpoint(eager=True))


def stored_facts(spark: SparkSession, data_dir: str, last_block: int | None = None, root: str | None = None) -> DataFrame:
    """The monthly facts of the sales up to ``last_block``, stored: the only read of the sales for the panel and its features."""
    sales = TB.read_sales(spark, data_dir)
    if last_block is not None:
        sales = sales.filter(F.col(BLOCK) <= last_block)
    return stage_write(A.monthly_facts(sales), "monthly_facts", root)


def _last_history_block(facts: DataFrame) -> int:
    latest = facts.agg(F.max(BLOCK)).first()[0]
    return D.LAST_HISTORY_BLOCK if latest is None else latest


def panel_plan(spark: SparkSession, data_dir: str, facts: DataFrame, last_history_block: int | None = None) -> DataFrame:
    """The dense panel of the stored ``facts`` as a plan (not stored).

    History ends with the latest month in the sales. With an earlier ``last_history_block``, for which the facts were
    cut, the next block plays the forecast month.
    """
    last = _last_history_block(facts) if last_history_block is None else last_history_block
    monthly = facts.where("price_rows > 0").select(*KEY, TARGET)
    return full_panel(monthly, cleaned_requests(spark, data_dir), last + 1)


def panel_with_history(spark: SparkSession, data_dir: str, facts: DataFrame, last_history_block: int | None = None,
                       trend_last_block: int | None = None, codes: bool = True) -> tuple[DataFrame, DataFrame]:
    """The panel as a plan whose rows know their item's and their shop's earlier months, so no lag needs a shuffle of the panel.

    Lags are taken with ``existed`` and the columns made from it. With ``codes`` the rows have their dimension codes too. The
    second plan gives the panel's ``grid_sums``, per shop or, with ``codes``, per shop and category.
    """
    last = _last_history_block(facts) if last_history_block is None else last_history_block
    source = P.panel_source(facts.where("price_rows > 0").select(*KEY, TARGET, *PRICE_SUMS), cleaned_requests(spark, data_dir), last + 1)
    shop_rows = P.shop_months(source).join(shop_revenue_ratio(facts, trend_last_block), [BLOCK, SHOP], "left")
    group, coded = None, source
    if codes:
        group = "shop_city"
        shop_dim, item_dim, cat_dim = dimensions(spark, data_dir)
        cities, _ = broadcast_if_small(shop_dim.select(SHOP, group).dropDuplicates([SHOP]))
        source = source.join(cities, SHOP, "left")
        shop_rows = DIM.enrich_shops(shop_rows, shop_dim)
        coded = DIM.enrich_items(coded, item_dim, cat_dim)
    sums = grid_sums(coded.where(F.col(BLOCK) <= last), shop_rows.select(BLOCK, SHOP, *([group] if group else [])),
                     (CATEGORY, "subtype_code") if codes else ())
    items = with_price_deltas(P.item_months(source, PRICE_SUMS, group), trend_last_block)
    items = with_item_trend(P.items_with_history(items, values=PRICE_DELTAS))
    if codes:
        items = DIM.enrich_items(items, item_dim, cat_dim)
    shop_rows = P.shops_with_history(shop_rows, values=["_revenue_ratio"], group=group).checkpoint(eager=True)
    return P.panel_rows(P.with_item_blocks(items), shop_rows, last + 1), sums


def stored_panel(spark: SparkSession, data_dir: str, last_history_block: int | None = None,
                 root: str | None = None) -> DataFrame:
    """The dense panel written once and read back."""
    facts = stored_facts(spark, data_dir, last_history_block, root)
    return stage_write(panel_plan(spark, data_dir, facts, last_history_block), "panel", root)


def stored_enriched_panel(spark: SparkSession, data_dir: str, facts: DataFrame | None = None,
                          root: str | None = None, last_history_block: int | None = None) -> DataFrame:
    """Panel rows with their dimension codes, stored; the monthly facts are built here unless given."""
    facts = stored_facts(spark, data_dir, last_history_block, root) if facts is None else facts
    panel = panel_plan(spark, data_dir, facts, last_history_block)
    shop_dim, item_dim, cat_dim = dimensions(spark, data_dir)
    enriched = DIM.enrich_dimensions(panel, shop_dim, item_dim, cat_dim).select(
        *panel.columns, "shop_city", "shop_category", "item_category_id", "name_2", "name_3",
        "type_code", "subtype_code")
    return stage_write(enriched, "panel_enriched", root)


def features_plan(spark: SparkSession, data_dir: str, last_history_block: int | None = None,
                  root: str | None = None, trend_last_block: int | None = None) -> DataFrame:
    """The feature table as a plan over the stored facts (not stored itself)."""
    facts = stored_facts(spark, data_dir, last_history_block, root)
    return panel_features(*panel_with_history(spark, data_dir, facts, last_history_block, trend_last_block))


def stored_features(spark: SparkSession, data_dir: str, last_history_block: int | None = None,
                    root: str | None = None, trend_last_block: int | None = None, table: str = "features") -> DataFrame:
    return stage_write(features_plan(spark, data_dir, last_history_block, root, trend_last_block), table, root)
