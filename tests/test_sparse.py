"""Sparse lag dataset: real rows against DuckDB, padding by count, zeros, draw law and repeatability."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators import sparse as SP
from panelcast.plans import jobs as J
from tests.compare import assert_matches_sql


def test_real_rows_match_sql(spark, small_dir, duck_small):
    rows = J.sparse_dataset(spark, small_dir).filter(~F.col("is_padding"))
    assert_matches_sql(rows, duck_small, SP.SPARSE_REAL_ROWS_SQL)


def test_real_rows_match_sql_odd(spark, odd_dir, duck_odd):
    rows = J.sparse_dataset(spark, odd_dir).filter(~F.col("is_padding"))
    assert_matches_sql(rows, duck_odd, SP.SPARSE_REAL_ROWS_SQL)


def test_scoring_set(spark, small_dir, duck_small):
    assert_matches_sql(J.sparse_scoring_set(spark, small_dir), duck_small, SP.SPARSE_SCORING_SET_SQL)


def test_zero_share(spark, small_dir, duck_small):
    assert_matches_sql(J.zero_share(spark, small_dir), duck_small, SP.ZERO_SHARE_SQL)


def test_assemble_features(spark, small_dir, duck_small):
    assert_matches_sql(J.assemble_features(spark, small_dir), duck_small, SP.ASSEMBLE_FEATURES_SQL)


def test_padding_count_rule():
    assert SP.padding_count(5, 3, 0.75) == 3
    assert SP.padding_count(5, 3, 0.866) == 9
    assert SP.padding_count(5, 3, 0.25) == 0
    with pytest.raises(ValueError):
        SP.padding_count(5, 3, 1.0)


def test_padding_law_and_repeatability(spark, small_dir):
    share = 0.95
    a = J.sparse_dataset(spark, small_dir, share=share, seed=7)
    b = J.sparse_dataset(spark, small_dir, share=share, seed=7)
    real = a.filter(~F.col("is_padding"))
    pad = a.filter(F.col("is_padding"))
    n = real.count()
    z = real.filter(F.coalesce(F.col("item_shop_cnt_day_lag_1") == 0, F.lit(True))).count()
    assert pad.count() == SP.padding_count(n, z, share) > 0
    zeros = pad.agg(*[F.max(F.abs(F.col(c))) for c in SP.LAG_COLUMNS + ["item_cnt_day"]]).first()
    assert all(v == 0 for v in zeros)
    assert pad.filter(F.col("date_block_num").isNotNull()).count() == 0
    assert pad.join(real.select("shop_id").distinct(), "shop_id", "left_anti").count() == 0
    assert pad.join(real.select("item_id").distinct(), "item_id", "left_anti").count() == 0
    key = ["shop_id", "item_id"]
    assert sorted(pad.select(*key).collect()) == sorted(b.filter(F.col("is_padding")).select(*key).collect())
    # The heaviest shop among real rows is also drawn most often, roughly in proportion.
    top = real.groupBy("shop_id").count().orderBy(F.desc("count"), "shop_id").first()
    drawn = pad.filter(F.col("shop_id") == top["shop_id"]).count() / pad.count()
    assert abs(drawn - top["count"] / n) < 0.05


def test_export_ranges_add_up(spark, small_dir):
    rows = {r["split"]: r for r in J.sparse_split_export(spark, small_dir).collect()}
    assert set(rows) == {"train", "valid", "test", "final_train"}
    assert rows["train"]["real_rows"] + rows["valid"]["real_rows"] + rows["test"]["real_rows"] == \
        rows["final_train"]["real_rows"]
    for r in rows.values():
        assert r["padding_rows"] >= 0


def test_padding_neither_joins_nor_sorts_the_rows(spark):
    real = spark.createDataFrame([(4, i % 3, i % 50) for i in range(600)], "date_block_num int, shop_id long, item_id long")
    made = SP.padding_rows(real, 5000, 600, per_task=700)
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and made.rdd.getNumPartitions() == 8
    assert made.count() == 5000 and made.select("shop_id", "item_id").distinct().count() == 150


def test_padding_draws_missing_ids_too(spark):
    real = spark.createDataFrame([(4, None, 7), (5, None, None), (6, None, None)], "date_block_num int, shop_id long, item_id long")
    made = SP.padding_rows(real, 3000, 3)
    assert made.where("shop_id IS NULL").count() == 3000 and 1800 < made.where("item_id IS NULL").count() < 2200
