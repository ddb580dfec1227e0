"""Streaming cleaning and monthly aggregates of the sales feed.

The feed is a folder (or glob) of Parquet files read with the declared sales
schema. Progress lives in a checkpoint folder, so a stopped job restarts where
it left off.

* ``stream_clean_sales`` appends cleaned rows to a Parquet sink; the file
  sink's commit log makes every micro-batch land exactly once.
* ``stream_monthly_totals`` adds up each micro-batch on its own and appends
  the sums to a log, tagged with the batch; ``current_totals`` adds up the
  batches. Nothing is held in memory between batches, so the number of keys is
  not bounded by it, and a late row for an old month still counts. A batch
  replayed after a failure is logged again, and only its last complete copy is
  read, so nothing is ever double counted.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import BLOCK, COUNT, ITEM, PRICE, SHOP, TARGET
from panelcast.functions.columns import nan_to_null, revenue
from panelcast.operators.clean import clean_sales
from panelcast.sources.tables import SALES_SCHEMA

BATCH_ID, COPY = "_batch_id", "_copy"
# Folder of a log, passed over when the log is read, that names the complete copies of its batches.
COMPLETE = "_complete"


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).withColumns({PRICE: nan_to_null(PRICE), COUNT: nan_to_null(COUNT)})


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_clean_sales(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Clean the feed and append to ``sink``; returns the streaming query."""
    cleaned = clean_sales(read_sales_stream(spark, source, max_files_per_trigger))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer, available_now)


def _batch_sums_writer(log: str, keys, value: Callable, name: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        tags = {BATCH_ID: F.lit(batch_id).cast("long"), COPY: F.lit(time.time_ns())}
        # Nearly every row has a key of its own, so rows are dealt out first rather than added up where they are read.
        sums = batch.repartition(*keys) if ITEM in keys else batch
        sums.groupBy(*keys).agg(F.sum(value()).alias(name)).withColumns(tags).write.mode("append").parquet(log)
        batch.sparkSession.range(1).select(*[c.alias(tag) for tag, c in tags.items()]).write.mode("append").parquet(f"{log}/{COMPLETE}")

    return write


def stream_keyed_totals(spark: SparkSession, source: str, log: str, checkpoint: str, keys, value: Callable,
                        name: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Sums of ``value`` per ``keys`` over each micro-batch of the cleaned feed, appended to ``log``."""
    cleaned = clean_sales(read_sales_stream(spark, source, max_files_per_trigger))
    writer = (cleaned.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_sums_writer(log, keys, value, name)))
    return _run(writer, available_now)


def stream_monthly_totals(spark: SparkSession, source: str, log: str, checkpoint: str, **kw):
    return stream_keyed_totals(spark, source, log, checkpoint, (BLOCK, SHOP, ITEM), lambda: F.col(COUNT), TARGET, **kw)


def stream_shop_month_revenue(spark: SparkSession, source: str, log: str, checkpoint: str, **kw):
    return stream_keyed_totals(spark, source, log, checkpoint, (BLOCK, SHOP), lambda: revenue(PRICE, COUNT),
                               "shop_month_revenue", **kw)


def current_totals(spark: SparkSession, log: str, keys, name: str) -> DataFrame:
    """The total of every key over all batches of a log."""
    copies = spark.read.parquet(f"{log}/{COMPLETE}").groupBy(BATCH_ID).agg(F.max(COPY).alias(COPY))
    sums = spark.read.parquet(log).join(F.broadcast(copies), [BATCH_ID, COPY], "left_semi")
    # A single batch has one row for each key already.
    totals = sums if copies.count() == 1 else sums.groupBy(*keys).agg(F.sum(name).alias(name))
    return totals.select(*keys, name)
