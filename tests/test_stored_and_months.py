"""Stored tables are replaced and read by name, and months follow the sales."""

import pytest
from pyspark.sql import functions as F

from panelcast.columns import BLOCK, TARGET
from panelcast.operators.splits import split_train_score
from panelcast.plans import jobs as J
from panelcast.sources import tables as TB
from panelcast.sources.sinks import new_run_path, read_stored, stage_write


def test_a_later_run_replaces_a_stored_table(spark):
    stage_write(spark.range(3), "replaced")
    stage_write(spark.range(5, 7), "replaced")
    assert sorted(row.id for row in read_stored(spark, "replaced").collect()) == [5, 6]


def test_a_run_that_stops_leaves_the_earlier_table(spark):
    stage_write(spark.range(3), "interrupted")
    spark.range(9).write.parquet(new_run_path(spark, "interrupted"))  # written, but never published
    assert read_stored(spark, "interrupted").count() == 3


@pytest.fixture(scope="module")
def later_dir(spark, small_dir, tmp_path_factory):
    """The small tables with a month of sales added: the last month's, moved one on."""
    folder = str(tmp_path_factory.mktemp("later"))
    for table in TB.TABLES:
        rows = TB.read_table(spark, small_dir, table)
        if table == "sales":
            rows = rows.union(rows.where(F.col(BLOCK) == 33).withColumn(BLOCK, F.lit(34)))
        rows.write.parquet(TB.table_location(folder, table))
    return folder


def test_an_added_month_shows_everywhere(spark, small_dir, later_dir):
    panel = J.full_panel(spark, later_dir)
    assert panel.agg(F.max(BLOCK)).first()[0] == 35
    assert panel.where((F.col(BLOCK) == 34) & (F.col(TARGET) > 0)).count() > 0
    assert J.sparse_dataset(spark, later_dir).agg(F.max(BLOCK)).first()[0] == 34
    # The added month repeats the one before, so the forecasts stay.
    before, after = (sorted(map(tuple, J.previous_value_forecast(spark, folder).collect()))
                     for folder in (small_dir, later_dir))
    assert before == after and any(value for _, value in after)


def test_splits_hold_no_target_among_the_features(spark):
    rows = spark.createDataFrame([(33, 1.0), (34, 0.0)], f"{BLOCK} int, {TARGET} double")
    made = split_train_score(rows)
    assert TARGET not in made.columns and {(r.split, r.label) for r in made.collect()} == {("train", 1.0), ("score", None)}


def test_stored_tables_are_packed_tightly(spark):
    stored = stage_write(spark.range(10), "packed")
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles()) and stored.count() == 10
