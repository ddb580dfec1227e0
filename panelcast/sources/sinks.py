"""Writers for stage outputs.

Each write goes to a new run folder under the table's folder and is published
once it is complete. ``read_stored`` gives the run published last, so a later run
replaces a table's content without deleting anything, and a run that stops halfway
leaves the earlier content in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import table_path


def new_run_path(spark: SparkSession, table: str, root: str | None = None) -> str:
    return f"{table_path(spark, table, root)}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, table: str, root: str | None = None, partition_by=None) -> str:
    """Write ``df`` as a new run of ``table``; returns the run's path."""
    path = new_run_path(df.sparkSession, table, root)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    publish(df.sparkSession, table, path, root)
    return path


def publish(spark: SparkSession, table: str, path: str, root: str | None = None) -> None:
    """Make the finished run at ``path`` the table's current content."""
    (spark.range(1).select(F.lit(path.rsplit("/", 1)[1]).alias("run"), F.lit(time.time_ns()).alias("published_ns"))
     .write.mode("append").parquet(f"{table_path(spark, table, root)}/_published"))


def read_stored(spark: SparkSession, table: str, root: str | None = None) -> DataFrame:
    """The current content of a stored table, by its name."""
    folder = table_path(spark, table, root)
    run = spark.read.parquet(f"{folder}/_published").orderBy(F.desc("published_ns")).first()["run"]
    return spark.read.parquet(f"{folder}/{run}")


def stage_write(df: DataFrame, table: str, root: str | None = None, partition_by=None) -> DataFrame:
    """Write and read back, cutting the lineage at a stored table."""
    path = write_parquet(df, table, root, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, table: str, root: str | None = None, order_by=None, single_file: bool = False) -> str:
    """UTF-8 CSV with a header; quotes doubled inside quoted fields."""
    path = new_run_path(df.sparkSession, table, root)
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def submission_write(forecast: DataFrame, table: str = "submission", root: str | None = None) -> str:
    """One forecast per request as CSV with header ID,item_cnt_month, ordered by ID."""
    return write_csv(forecast.select("ID", "item_cnt_month"), table, root, order_by=["ID"])
