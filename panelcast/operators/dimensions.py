"""Shop, category and item dimensions parsed from their names and encoded as codes.

Codes are zero-based ranks among the sorted distinct values, in code-point
order (digits, Latin, Cyrillic; capitals first), fitted over the whole
dimension table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import CATEGORY, ITEM, SHOP
from panelcast.functions import names as N
from panelcast.operators.indexing import dense_codes, dense_codes_sized
from panelcast.operators.joins import broadcast_if_small


def shop_attributes(shops: DataFrame, fixes=D.SHOP_NAME_FIXES) -> DataFrame:
    return shops.select(SHOP, N.shop_city("shop_name", fixes).alias("city"),
                        N.shop_category("shop_name", fixes).alias("category"))


def category_attributes(categories: DataFrame) -> DataFrame:
    return categories.select(CATEGORY, N.category_type().alias("type"), N.category_subtype().alias("subtype"))


def item_tags(items: DataFrame) -> DataFrame:
    return N.with_item_tags(items).select(ITEM, "name_2", "name_3")


def item_name_clean(items: DataFrame) -> DataFrame:
    return items.select(ITEM, N.item_name_clean().alias("item_name_clean"))


def item_platform(items: DataFrame) -> DataFrame:
    return N.with_item_platform(N.with_item_tags(items)).select(ITEM, "platform")


def _with_codes(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column by its code; ``columns`` maps text column -> code column."""
    for text, code in columns.items():
        codes, n = dense_codes_sized(df, text, code)
        df = df.join(F.broadcast(codes) if n <= D.BROADCAST_MAX_ROWS else codes, on=text, how="left")
    return df


def shop_dimension(shops: DataFrame) -> DataFrame:
    """(shop_id, shop_city, shop_category) codes for every shop row, merged shops included."""
    attrs = shop_attributes(shops)
    return _with_codes(attrs, {"city": "shop_city", "category": "shop_category"}).select(
        SHOP, "shop_city", "shop_category")


def category_dimension(categories: DataFrame) -> DataFrame:
    attrs = category_attributes(categories)
    return _with_codes(attrs, {"type": "type_code", "subtype": "subtype_code"}).select(
        CATEGORY, "type_code", "subtype_code")


def item_dimension(items: DataFrame) -> DataFrame:
    """(item_id, item_category_id, name_2, name_3): platform and format tag codes per item."""
    tags = (N.with_item_platform(N.with_item_tags(items, platform_tag="_tag", format_tag="_format"),
                                 tag="_tag", out="_platform")
            .select(ITEM, CATEGORY, "_platform", "_format"))
    return _with_codes(tags, {"_platform": "name_2", "_format": "name_3"}).select(ITEM, CATEGORY, "name_2", "name_3")


def label_encode(values: DataFrame, column: str) -> DataFrame:
    """(value, code) for each distinct value of ``column``."""
    return dense_codes(values, column, "code").select(F.col(column).alias("value"), "code")


def enrich_shops(rows: DataFrame, shop_dim: DataFrame, max_rows: int = D.BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join the shop codes; NULL where a shop has no dimension row."""
    return rows.join(broadcast_if_small(shop_dim, max_rows)[0], on=SHOP, how="left")


def enrich_items(rows: DataFrame, item_dim: DataFrame, category_dim: DataFrame, max_rows: int = D.BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join the item and category codes; NULL where a dimension row is missing.

    The item dimension grows with the catalogue, so it is broadcast only when small and otherwise joined by a shuffle on item_id.
    """
    return (rows.join(broadcast_if_small(item_dim, max_rows)[0], on=ITEM, how="left")
            .join(broadcast_if_small(category_dim, max_rows)[0], on=CATEGORY, how="left"))


def enrich_dimensions(panel: DataFrame, shop_dim: DataFrame, item_dim: DataFrame, category_dim: DataFrame,
                      max_rows: int = D.BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join the shop, item and category codes to panel rows."""
    return enrich_items(enrich_shops(panel, shop_dim, max_rows), item_dim, category_dim, max_rows)


# Oracles in DuckDB SQL. DuckDB compares strings by code point as well.
SHOP_ATTRIBUTES_SQL = """
WITH fixed AS (
  SELECT shop_id, CASE WHEN shop_name = 'Сергиев Посад ТЦ "7Я"' THEN 'СергиевПосад ТЦ "7Я"' ELSE shop_name END AS n
  FROM shops)
SELECT shop_id,
       regexp_replace(split_part(n, ' ', 1), '^!', '') AS city,
       CASE WHEN split_part(n, ' ', 2) IN ('ТЦ', 'ТРК', 'ТРЦ', 'ТК') THEN split_part(n, ' ', 2) ELSE 'etc' END AS category
FROM fixed
"""
SHOP_DIMENSION_SQL = f"""
WITH a AS ({SHOP_ATTRIBUTES_SQL})
SELECT shop_id,
       (DENSE_RANK() OVER (ORDER BY city) - 1)::INT AS shop_city,
       (DENSE_RANK() OVER (ORDER BY category) - 1)::INT AS shop_category
FROM a
"""
CATEGORY_ATTRIBUTES_SQL = """
WITH t AS (
  SELECT item_category_id, item_category_name AS n,
         CASE split_part(item_category_name, ' ', 1)
              WHEN 'Игровые' THEN 'Игры' WHEN 'Аксессуары' THEN 'Игры' WHEN 'PC' THEN 'Музыка'
              ELSE split_part(item_category_name, ' ', 1) END AS t0
  FROM item_categories)
SELECT item_category_id,
       CASE WHEN t0 IN ('Игры', 'Карты', 'Кино', 'Книги', 'Музыка', 'Подарки', 'Программы', 'Служебные', 'Чистые')
            THEN t0 ELSE 'etc' END AS type,
       trim(CASE WHEN strpos(n, '-') > 0 THEN split_part(n, '-', 2) ELSE n END) AS subtype
FROM t
"""
CATEGORY_DIMENSION_SQL = f"""
WITH a AS ({CATEGORY_ATTRIBUTES_SQL})
SELECT item_category_id,
       (DENSE_RANK() OVER (ORDER BY type) - 1)::INT AS type_code,
       (DENSE_RANK() OVER (ORDER BY subtype) - 1)::INT AS subtype_code
FROM a
"""
ITEM_TAGS_SQL = """
WITH t AS (
  SELECT item_id,
         CASE WHEN strpos(item_name, '[') > 0
              THEN lower(regexp_replace(substr(item_name, strpos(item_name, '[') + 1), '[^A-Za-z0-9А-Яа-я]+', ' ', 'g'))
              ELSE '0' END AS t2,
         CASE WHEN strpos(item_name, '(') > 0
              THEN lower(regexp_replace(substr(item_name, strpos(item_name, '(') + 1), '[^A-Za-z0-9А-Яа-я]+', ' ', 'g'))
              ELSE '0' END AS name_3
  FROM item_catalog)
SELECT item_id, CASE WHEN t2 = '0' THEN '0' ELSE substr(t2, 1, length(t2) - 1) END AS name_2, name_3 FROM t
"""
ITEM_NAME_CLEAN_SQL = """
SELECT item_id,
       trim(regexp_replace(split_part(split_part(lower(item_name), '[', 1), '(', 1), '[^A-Za-z0-9А-Яа-я]+', ' ', 'g'))
         AS item_name_clean
FROM item_catalog
"""
ITEM_PLATFORM_SQL = f"""
WITH tags AS ({ITEM_TAGS_SQL}),
     s1 AS (SELECT item_id, name_2,
                   CASE WHEN split_part(name_2, ' ', 1) = 'xbox' THEN substr(name_2, 1, 8)
                        ELSE split_part(name_2, ' ', 1) END AS p FROM tags),
     s2 AS (SELECT item_id, CASE WHEN p IN ('x360', 'xbox360') THEN 'xbox 360' ELSE p END AS p FROM s1),
     s3 AS (SELECT item_id, replace(CASE WHEN p = '' THEN 'mac' ELSE p END, ' ', '') AS p FROM s2),
     s4 AS (SELECT item_id, CASE WHEN p IN ('pc', 'pс', 'рс') THEN 'pc' WHEN p = 'рs3' THEN 'ps3' ELSE p END AS p FROM s3)
SELECT item_id,
       CASE WHEN p IN ('5c5', '5c7', '5f4', '6dv', '6jv', '6l6', 'android', 'hm3', 'j72', 'kf6', 'kf7', 'kg4',
                       'ps2', 's3v', 's4v', 'англ', 'русская', 'только', 'цифро') THEN 'etc' ELSE p END AS platform
FROM s4
"""
LABEL_ENCODE_SQL = f"""
WITH p AS ({ITEM_PLATFORM_SQL}), v AS (SELECT DISTINCT platform AS value FROM p)
SELECT value, (DENSE_RANK() OVER (ORDER BY value) - 1)::INT AS code FROM v
"""
ITEM_DIMENSION_SQL = f"""
WITH p AS ({ITEM_PLATFORM_SQL}), t AS ({ITEM_TAGS_SQL})
SELECT i.item_id, i.item_category_id,
       (DENSE_RANK() OVER (ORDER BY p.platform) - 1)::INT AS name_2,
       (DENSE_RANK() OVER (ORDER BY t.name_3) - 1)::INT AS name_3
FROM item_catalog i JOIN p ON p.item_id = i.item_id JOIN t ON t.item_id = i.item_id
"""
