"""Streaming jobs stopped midway and restarted must end equal to the batch results."""

import tempfile

from pyspark.sql import functions as F

from panelcast.columns import BLOCK, KEY, SHOP, TARGET
from panelcast.operators.aggregates import monthly_sales, shop_month_revenue
from panelcast.operators.clean import clean_sales
from panelcast.streaming import sales_stream as ST
from tests.compare import assert_frames_match


def _feed(spark, small_dir):
    """The sales split into files by month range; the last file holds early months (late rows)."""
    folder = tempfile.mkdtemp(prefix="feed-")
    raw = spark.read.parquet(f"{small_dir}/sales_train.parquet")
    parts = [(0, 10), (10, 20), (20, 34)]
    late = raw.filter(F.col(BLOCK) < 5).limit(200)
    files = []
    for i, (lo, hi) in enumerate(parts):
        files.append(raw.filter((F.col(BLOCK) >= lo) & (F.col(BLOCK) < hi)))
    files.append(late)
    return folder, files


def _write(df, folder, i):
    df.coalesce(1).write.parquet(f"{folder}/part{i}")


def test_clean_sink_and_totals_survive_restart(spark, small_dir):
    folder, files = _feed(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{folder}/part*"
    for i in range(2):
        _write(files[i], folder, i)
    ST.stream_clean_sales(spark, source, f"{work}/sink", f"{work}/ck_sink", max_files_per_trigger=1)
    ST.stream_monthly_totals(spark, source, f"{work}/log_m", f"{work}/ck_m", max_files_per_trigger=1)
    ST.stream_shop_month_revenue(spark, source, f"{work}/log_r", f"{work}/ck_r", max_files_per_trigger=1)
    for i in range(2, 4):
        _write(files[i], folder, i)
    # Restart with the same checkpoints: only the new files are processed.
    ST.stream_clean_sales(spark, source, f"{work}/sink", f"{work}/ck_sink", max_files_per_trigger=1)
    ST.stream_monthly_totals(spark, source, f"{work}/log_m", f"{work}/ck_m", max_files_per_trigger=1)
    ST.stream_shop_month_revenue(spark, source, f"{work}/log_r", f"{work}/ck_r", max_files_per_trigger=1)
    # A third start with nothing new changes nothing.
    ST.stream_monthly_totals(spark, source, f"{work}/log_m", f"{work}/ck_m", max_files_per_trigger=1)

    raw = spark.read.schema(ST.SALES_SCHEMA).parquet(*[f"{folder}/part{i}" for i in range(4)])
    raw = raw.withColumns({"item_price": ST.nan_to_null("item_price"), "item_cnt_day": ST.nan_to_null("item_cnt_day")})
    expected_clean = clean_sales(raw).toPandas()
    assert_frames_match(spark.read.schema(ST.SALES_SCHEMA).parquet(f"{work}/sink"), expected_clean)
    assert_frames_match(ST.current_totals(spark, f"{work}/log_m", KEY, TARGET),
                        monthly_sales(clean_sales(raw)).toPandas(), rel=1e-9)
    assert_frames_match(ST.current_totals(spark, f"{work}/log_r", (BLOCK, SHOP), "shop_month_revenue"),
                        shop_month_revenue(clean_sales(raw)).toPandas(), rel=1e-9)


def test_stream_jobs_equal_batch(spark, small_dir):
    from panelcast.plans import jobs as J

    assert_frames_match(J.streaming_clean_sales_sink(spark, small_dir), J.clean_sales(spark, small_dir).toPandas())
    assert_frames_match(J.streaming_monthly_sales(spark, small_dir), J.monthly_sales(spark, small_dir).toPandas(),
                        rel=1e-9)
    assert_frames_match(J.streaming_shop_month_revenue(spark, small_dir),
                        J.shop_month_revenue(spark, small_dir).toPandas(), rel=1e-9)


def test_replayed_batch_counts_once(spark, small_dir):
    raw = spark.read.schema(ST.SALES_SCHEMA).parquet(f"{small_dir}/sales_train.parquet")
    cleaned = clean_sales(raw.withColumns({"item_price": ST.nan_to_null("item_price"), "item_cnt_day": ST.nan_to_null("item_cnt_day")}))
    log = tempfile.mkdtemp(prefix="stream-") + "/log"
    write = ST._batch_sums_writer(log, KEY, lambda: F.col("item_cnt_day"), TARGET)
    for batch_id, months in ((0, F.col(BLOCK) < 20), (0, F.col(BLOCK) < 20), (1, F.col(BLOCK) >= 20), (1, F.col(BLOCK) >= 20)):
        write(cleaned.where(months), batch_id)
    # Left behind by a run that stopped before its batch was complete.
    spark.read.parquet(log).limit(50).withColumn(ST.COPY, F.lit(2**62)).write.mode("append").parquet(log)
    assert_frames_match(ST.current_totals(spark, log, KEY, TARGET), monthly_sales(cleaned).toPandas(), rel=1e-9)


def test_totals_are_not_held_between_batches(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    query = ST.stream_monthly_totals(spark, f"{small_dir}/sales_train.[p]arquet", f"{work}/log", f"{work}/progress")
    assert query.recentProgress and not any(progress["stateOperators"] for progress in query.recentProgress)
