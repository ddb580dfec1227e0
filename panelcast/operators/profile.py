"""Profiles of the raw sales: counts, keys, summary statistics, repeated rows.

Everything is an aggregate with a map-side partial step; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import BLOCK, COUNT, DATE, ITEM, PRICE, SALES_COLUMNS, SHOP
from panelcast.operators.distributions import quantiles, value_counts

NUMERIC_COLUMNS = (BLOCK, SHOP, ITEM, PRICE, COUNT)
QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}


def rows_per_shop(raw: DataFrame) -> DataFrame:
    """Rows with a date per shop, shops as given."""
    return raw.groupBy(SHOP).agg(F.count(DATE).alias("rows"))


def rows_per_period(raw: DataFrame) -> DataFrame:
    """Rows with a quantity per block."""
    return raw.groupBy(BLOCK).agg(F.count(COUNT).alias("rows"))


def distinct_keys(raw: DataFrame) -> DataFrame:
    """(kind, value): distinct blocks, shops and items of the raw sales."""
    parts = [raw.select(F.lit(kind).alias("kind"), F.col(c).cast("bigint").alias("value")).distinct()
             for kind, c in (("block", BLOCK), ("shop", SHOP), ("item", ITEM))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def last_period(raw: DataFrame) -> DataFrame:
    return raw.agg(F.max(BLOCK).cast("int").alias("last_block"))


def _statistics(raw: DataFrame, quartiles=None) -> DataFrame:
    """(column_name, statistic, value) from one pass over the rows; ``quartiles`` gives three more columns."""
    aggs = []
    for c in NUMERIC_COLUMNS:
        x = F.col(c).cast("double")
        values = {"count": F.count(x).cast("double"), "mean": F.avg(x), "std": F.stddev_samp(x), "min": F.min(x), "max": F.max(x)}
        aggs += [value.alias(f"{c}|{name}") for name, value in (values | (quartiles(x) if quartiles else {})).items()]
    row = raw.agg(*aggs)
    pairs = ", ".join(f"'{c.split('|')[0]}', '{c.split('|')[1]}', `{c}`" for c in row.columns)
    return row.selectExpr(f"stack({len(row.columns)}, {pairs}) AS (column_name, statistic, value)")


def describe(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each numeric column.

    NULL and NaN are left out (read NaN as NULL). Quartiles are exact: values are counted and sorted over many
    tasks. A column without values has NULL quartiles.
    """
    counted = value_counts(raw, NUMERIC_COLUMNS, {"rows": F.lit(True)})
    found = quantiles(counted, QUARTILES.values(), partitions)
    names = F.create_map(*[F.lit(x) for name, share in QUARTILES.items() for x in (share, name)])
    spark = raw.sparkSession
    wanted = spark.range(1).select(F.explode(F.array(*map(F.lit, NUMERIC_COLUMNS))).alias("name")).select(
        "name", F.explode(F.array(*map(F.lit, QUARTILES.values()))).alias("share"))
    return _statistics(raw).unionByName(wanted.join(found, ["name", "share"], "left").select(
        F.col("name").alias("column_name"), names[F.col("share")].alias("statistic"), "value"))


def approx_describe(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``describe`` with quartiles from a bounded-memory sketch (rank error about 1/accuracy)."""
    return _statistics(raw, lambda x: {name: F.percentile_approx(x, q, accuracy) for name, q in QUARTILES.items()})


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies (NULL and NaN match themselves)."""
    return (raw.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def approx_items_per_shop_month(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct items per (block, shop) with a HyperLogLog++ sketch."""
    return cleaned.groupBy(BLOCK, SHOP).agg(
        F.approx_count_distinct(ITEM, rsd).cast("double").alias("items_estimate"))


# Oracles in DuckDB SQL over the raw tables.
ROWS_PER_SHOP_SQL = "SELECT shop_id, COUNT(date) AS rows FROM sales_train GROUP BY 1"
ROWS_PER_PERIOD_SQL = """
SELECT date_block_num, COUNT(CASE WHEN NOT isnan(item_cnt_day) THEN 1 END) AS rows FROM sales_train GROUP BY 1
"""
DISTINCT_KEYS_SQL = """
SELECT DISTINCT 'block' AS kind, date_block_num::BIGINT AS value FROM sales_train
UNION ALL SELECT DISTINCT 'shop', shop_id::BIGINT FROM sales_train
UNION ALL SELECT DISTINCT 'item', item_id::BIGINT FROM sales_train
"""
LAST_PERIOD_SQL = "SELECT MAX(date_block_num)::INT AS last_block FROM sales_train"
REPEATED_SALES_ROWS_SQL = """
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, COUNT(*) AS copies
FROM sales_train GROUP BY ALL HAVING COUNT(*) > 1
"""


def _describe_sql() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        x = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
        stats = {"count": f"COUNT({x})::DOUBLE", "mean": f"AVG({x})", "std": f"STDDEV_SAMP({x})",
                 "min": f"MIN({x})", "25%": f"QUANTILE_CONT({x}, 0.25)", "50%": f"QUANTILE_CONT({x}, 0.5)",
                 "75%": f"QUANTILE_CONT({x}, 0.75)", "max": f"MAX({x})"}
        for s, e in stats.items():
            parts.append(f"SELECT '{c}' AS column_name, '{s}' AS statistic, {e} AS value FROM sales_train")
    return "\nUNION ALL ".join(parts)


DESCRIBE_SALES_SQL = _describe_sql()
