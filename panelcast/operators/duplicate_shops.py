"""Shops that are probably one shop under two ids, by the words of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import BLOCK, SHOP

SIMILARITY = 0.5


def name_words(name: str = "shop_name") -> Column:
    """The distinct words of a shop name; case, punctuation and order don't matter."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit("[a-z0-9а-яё]+"), F.lit(0)))


def duplicate_shops(shops: DataFrame, sales: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(shop_id, merge_into, similarity, common_months): pairs of shops whose names share most words.

    Similarity is the number of shared words over the number of distinct words in both names, and must exceed
    ``similarity``. The shop that sold last stays, in a tie the one with the smaller id. A shop without sales counts as
    the earliest. Few ``common_months`` suggest that one shop took over from the other.
    """
    months = sales.select(SHOP, BLOCK).distinct().groupBy(SHOP).agg(F.collect_list(BLOCK).alias("months"))
    shop = F.struct(F.col(SHOP).alias("id"), F.size("words").alias("size"), F.coalesce("months", F.array()).alias("months"))
    known = shops.select(SHOP, name_words().alias("words")).distinct().join(months, SHOP, "left").select("words", shop.alias("shop"))
    named = known.select("shop", F.explode("words").alias("word")).checkpoint(eager=True)
    one, two = named.withColumnRenamed("shop", "one"), named.withColumnRenamed("shop", "two")
    pairs = (one.join(two, "word").where("one.id < two.id").groupBy("one", "two").agg(F.count(F.lit(1)).alias("shared"))
             .withColumn("similarity", F.col("shared") / (F.col("one.size") + F.col("two.size") - F.col("shared"))))

    def last(shop: str) -> Column:
        return F.coalesce(F.array_max(f"{shop}.months"), F.lit(-1))

    later = last("two") > last("one")
    return pairs.where(F.col("similarity") > similarity).select(
        F.when(later, F.col("one.id")).otherwise(F.col("two.id")).alias(SHOP),
        F.when(later, F.col("two.id")).otherwise(F.col("one.id")).alias("merge_into"), "similarity",
        F.size(F.array_intersect("one.months", "two.months")).cast("long").alias("common_months"))


# The same in DuckDB SQL over the raw tables.
DUPLICATE_SHOP_CANDIDATES_SQL = """
WITH w AS (SELECT DISTINCT shop_id, unnest(regexp_extract_all(lower(shop_name), '[a-z0-9а-яё]+')) AS word FROM shops),
n AS (SELECT shop_id, COUNT(*) AS n FROM w GROUP BY 1),
m AS (SELECT DISTINCT shop_id, date_block_num AS b FROM sales_train),
l AS (SELECT n.shop_id, n, COALESCE(MAX(b), -1) AS last FROM n LEFT JOIN m USING (shop_id) GROUP BY 1, 2),
p AS (SELECT x.shop_id AS a, y.shop_id AS b, COUNT(*) AS shared FROM w x JOIN w y USING (word) WHERE x.shop_id < y.shop_id GROUP BY 1, 2),
s AS (SELECT a, b, shared / (la.n + lb.n - shared)::DOUBLE AS similarity, lb.last > la.last AS later
      FROM p JOIN l la ON la.shop_id = a JOIN l lb ON lb.shop_id = b)
SELECT CASE WHEN later THEN a ELSE b END AS shop_id, CASE WHEN later THEN b ELSE a END AS merge_into, similarity,
       (SELECT COUNT(*) FROM m x JOIN m y ON x.b = y.b WHERE x.shop_id = s.a AND y.shop_id = s.b) AS common_months
FROM s WHERE similarity > 0.5
"""
