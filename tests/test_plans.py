"""Physical plans: no Python evaluation, no Cartesian product, no unpartitioned window over panel rows."""

import numpy as np
import pytest
from panelcast.operators import aggregates as A
from panelcast.operators import panel as P
from panelcast.operators.sparse import real_rows, scoring_set
from panelcast.plans import jobs as J
from panelcast.plans import stages as S
from panelcast.plans.features import build_feature_table, model_ready
from panelcast.sources import tables as TB

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_feature_plan_shape(spark, small_dir):
    facts = S.stored_facts(spark, small_dir)
    plan = _plan(build_feature_table(S.stored_enriched_panel(spark, small_dir, facts), facts))
    assert not [f for f in FORBIDDEN if f in plan]
    # Every window over panel rows is partitioned by the item.
    for line in plan.splitlines():
        if line.strip().lstrip("+-: ").startswith("Window") and "item_cnt_month" in line:
            assert "windowspecdefinition(item_id" in line, line
    # The panel is exchanged once, by item.
    assert plan.count("hashpartitioning(item_id") == 1


@pytest.mark.parametrize("job", [J.price_trend, S.features_plan, J.mean_enc_shop], ids=lambda job: job.__name__)
def test_no_panel_row_is_shuffled_or_sorted(spark, small_dir, job):
    plan = _plan(job(spark, small_dir)).splitlines()
    made = next(n for n, line in enumerate(plan) if "BroadcastHashJoin [date_block_num" in line and "_shop_totals" in line)
    steps = [line.split("+-")[-1].split(":-")[-1].lstrip("* ()0123456789").split()[0] for line in plan[:made]]
    assert not {"Exchange", "Sort", "Window", "SortMergeJoin"} & set(steps), steps


def test_sales_are_read_once_for_the_feature_table(spark, small_dir, monkeypatch):
    read, reads = TB.read_table, []
    monkeypatch.setattr(TB, "read_table", lambda *args, **more: reads.append(args[2]) or read(*args, **more))
    facts = S.stored_facts(spark, small_dir)
    built = [S.panel_plan(spark, small_dir, facts), build_feature_table(S.stored_enriched_panel(spark, small_dir, facts), facts)]
    assert reads.count("sales") == 1
    assert not [df for df in built if any("sales_train" in file for file in df.inputFiles())]


def test_model_ready_table_stores_no_other_features(spark, small_dir, monkeypatch):
    write, tables = S.stage_write, []

    def noted(df, table, *args):
        tables.append(table)
        return write(df, table, *args)

    monkeypatch.setattr(S, "stage_write", noted)
    monkeypatch.setattr(J, "stage_write", noted)
    ready = J.model_ready_table(spark, small_dir)
    assert "model_ready" in tables and "features" not in tables
    features = model_ready(S.stored_features(spark, small_dir))
    assert ready.count() == features.count() and ready.exceptAll(features).isEmpty()


def test_splits_store_no_feature_table(spark, small_dir, monkeypatch):
    write, tables = S.stage_write, []

    def noted(df, table, *args, **more):
        tables.append(table)
        return write(df, table, *args, **more)

    monkeypatch.setattr(S, "stage_write", noted)
    monkeypatch.setattr(J, "stage_write", noted)
    assert not J.split_train_score(spark, small_dir).isEmpty()
    assert "split_train_score" in tables and "features" not in tables


def test_partitions_follow_the_panel(spark, small_dir):
    monthly = S.stored_facts(spark, small_dir)
    rows = P.grid_rows(monthly)
    assert rows == P.period_grid(monthly).count()
    assert P.panel_partitions(spark, rows, 1000) == -(-rows // 1000) > P.panel_partitions(spark, rows // 2, 1000)


def test_other_plans_have_no_product_or_python(spark, small_dir):
    facts = S.stored_facts(spark, small_dir)
    monthly = A.monthly_price_and_sales(TB.read_sales(spark, small_dir))
    built = [S.panel_plan(spark, small_dir, facts), P.period_grid(facts), real_rows(monthly),
             scoring_set(monthly, TB.read_requests(spark, small_dir), 34)]
    for df in built:
        assert "Exchange" in _plan(df) and not [f for f in FORBIDDEN if f in _plan(df)]


def test_sales_are_dealt_out_before_they_are_added_up(spark, small_dir):
    sales = TB.read_sales(spark, small_dir)
    for df in (A.monthly_facts(sales), A.monthly_price_and_sales(sales)):
        # Plans are printed from the result down to the source.
        assert _plan(df).rindex("HashAggregate") < _plan(df).index("Exchange")


def test_unused_lags_are_not_fetched(spark):
    rows = spark.createDataFrame([(b, s, 1, float(b), [b]) for b in (0, 1, 3) for s in (1, 2)],
                                 "date_block_num int, shop_id long, item_id long, small double, large array<int>")
    lags = P.with_exact_lags(rows, {"small_1": ("small", 1), "large_2": ("large", 2)})
    assert {(r.date_block_num, r.small_1, r.large_2 and r.large_2[0]) for r in lags.collect()} == {(0, None, None), (1, 0.0, None), (3, None, 1)}
    *steps, source = lags.select("small_1")._jdf.queryExecution().optimizedPlan().toString().strip().splitlines()
    assert "large" in source and not any("large" in step for step in steps)
